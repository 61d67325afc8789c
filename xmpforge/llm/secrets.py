"""Leaked credentials in texts, found by a pattern and confirmed by a random forest.

The pattern alone also finds checksums, card numbers and placeholders. A
forest trained on labelled findings tells them apart. It is applied as one
SQL expression inside each row, so texts are neither shuffled nor joined.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MASK = "[secret]"

# Words next to a finding that speak for and against a secret, and words whose letters fill placeholders.
SECRET_WORDS = "passw|pwd|secret|token|api.?key|access.?key|auth(?!or)|credential|private|bearer"
PUBLIC_WORDS = "sha|commit|hash|checksum|digest|md5|uuid|guid|build|order|card|invoice|isbn|serial|tracking"
SAMPLE_WORDS = "example|sample|dummy|test|your|placeholder|change.?me|fake|redacted|xxx"
DICTIONARY = ("example|sample|dummy|test|your|placeholder|change|fake|redacted|xxx|secret|password|token|key|here|"
              "insert|value|access|api|the|and|with|for|this|that|version|release|config|default|user|name|file")

KEY_PREFIXES = "AKIA|ASIA|ghp_|gho_|sk_live_|sk-|xox[bp]-|AIza|glpat-|npm_"
ASSIGNMENT = rf"(?<=(?i:{SECRET_WORDS})[^\s=:]{{0,20}}\s?[=:]>?\s?[\x22\x27]?)"
# What a secret word is given: all between quotes, or up to a blank or separator.
GIVEN = (rf"(?<=[=:>\s\x22\x27])(?<=[=:]>?\s?[\x22\x27]?){ASSIGNMENT}"
         r"(?:(?<=[\x22\x27])[^\s\x22\x27]{6,}(?=[\x22\x27])|[^\s\x22\x27<>,;&]{5,}[^\s\x22\x27<>,;&.:])")
# Elsewhere, 16 or more key characters in a row. Without a digit, they have a key's prefix or letters of both cases.
CANDIDATE = (rf"{GIVEN}|(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{16}})(?:(?=[A-Za-z+/_-]*+[0-9])"
             rf"|(?={KEY_PREFIXES})|(?=[A-Z+/_-]*+[a-z])(?=[a-z+/_-]*+[A-Z])|(?<=(?i:bearer)\s))"
             r"[A-Za-z0-9+/_-]{16,}+={0,2}")

#: Each feature of a finding ``x`` with ``value``, ``before``, ``after`` and ``path``.
FEATURES = {
    "length": "length(x.value)",
    "transitions": """(regexp_count(x.value, '[a-z][^a-z]') + regexp_count(x.value, '[A-Z][^A-Z]')
        + regexp_count(x.value, '[0-9][^0-9]')) / length(x.value)""",
    "digits": "regexp_count(x.value, '[0-9]') / length(x.value)",
    "upper": "regexp_count(x.value, '[A-Z]') / length(x.value)",
    "separators": "regexp_count(x.value, '[-_/]') / length(x.value)",
    "signs": "regexp_count(x.value, '[^A-Za-z0-9/_.-]') / length(x.value)",
    "vowels": "regexp_count(lower(x.value), '[aeiou]') / length(x.value)",
    "code": r"int(x.value rlike '[(){}]|^[$%][A-Za-z_]+$|^[*]+$|^https?:|^[a-z]+([.][A-Za-z_]+)+$')",
    "encoded_file": r"int(x.before rlike '(base64, ?|[A-Za-z0-9+/]{30}\\s)$')",
    "distinct": "size(array_distinct(split(x.value, ''))) / length(x.value)",
    "key_prefix": f"int(x.value rlike '^({KEY_PREFIXES})')",
    "uuid": "int(lower(x.value) rlike '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$')",
    "dictionary": f"1 - length(regexp_replace(lower(x.value), '{DICTIONARY}', '')) / length(x.value)",
    "assigned": r"""int(x.before rlike '[=:]\\s*["\']?$')""",
    "secret_word": f"int(lower(x.before) rlike '({SECRET_WORDS})[^ ]* ?[^ ]? ?[^ ]?$')",
    "public_word": f"int(lower(x.before) rlike '({PUBLIC_WORDS})[^ ]* ?[^ ]? ?[^ ]?$')",
    "sample_near": f"int(lower(concat(x.before, ' ', x.after)) rlike '{SAMPLE_WORDS}')",
    "sample_path": f"int(lower(x.path) rlike '{SAMPLE_WORDS}|fixture|docs/')",
}


def labelled_findings(spark: SparkSession, rows: int = 20_000) -> DataFrame:
    """Made-up findings with ``label`` 1 for a secret and 0 for a false alarm.

    Every value is drawn by a hash of its row number, so the set is the same
    each time. Use findings that people have labelled, in the same columns,
    where there are some.
    """
    def draw(alphabet: str, length: str, salt: int) -> str:
        return (f"array_join(transform(sequence(1, {length}), k -> substr('{alphabet}', "
                f"int(pmod(xxhash64(id, k, {salt}), {len(alphabet)})) + 1, 1)), '')")

    hexes, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    letters = mixed[:52]
    syllables = "'inter', 'nation', 'able', 'count', 'view', 'model', 'ement', 'ation', 'graph', 'under', 'stand', 'ing'"
    draw_word = f"element_at(array({syllables}), int(pmod(xxhash64(id, k, 23), 12)) + 1)"
    word = f"array_join(transform(sequence(1, 2), k -> {draw_word}), '')"
    size = "int(16 + pmod(xxhash64(id, 7), 30))"
    # Value, words before it, label.
    kinds = [
        (f"concat('AKIA', {draw(upper, '16', 1)})", "array('and the ', 'key ', 'aws_access_key_id = ')", 1),
        (f"concat(element_at(array('ghp_', 'sk_live_', 'glpat-', 'AIza'), n), {draw(mixed, '32', 2)})",
         "array('of ', 'token: ', 'use ')", 1),
        (draw(hexes, size, 3), "array('password=', 'token = \"', 'secret: ', 'api_key=\"')", 1),
        (draw(mixed, size, 4), "array('password: ', 'auth_token = \"', 'client_secret=', 'Bearer ')", 1),
        (draw(hexes, "40", 5), "array('commit ', 'sha1: ', 'merged in ', 'of the ')", 0),
        (draw(hexes, "element_at(array(32, 64, 40, 64), n)", 6), "array('md5=', 'checksum: ', 'digest \"', 'and ')", 0),
        (f"concat_ws('-', {', '.join(draw(hexes, str(k), 10 + i) for i, k in enumerate((8, 4, 4, 4, 12)))})",
         "array('id=', 'uuid: ', 'for ', 'request ')", 0),
        (draw("0123456789", "int(16 + pmod(xxhash64(id, 8), 4))", 9), "array('card ', 'and ', 'order: ', '')", 0),
        ("concat(element_at(array('your-secret-key-', 'example_token_', 'xxxxxxxxxxxxxxxx', 'change-me-password-'), n), id % 100)",
         "array('password=', 'token = \"', 'api_key: ', 'use ')", 0),
        ("concat(element_at(array('release-version-', 'default_config_file_', 'user/name/value/', 'this-and-that-'), n), id % 1000)",
         "array('see ', 'file: ', 'path=', 'the ')", 0),
        # Without digits: keys and passwords, then names in code, long words and paths.
        (f"if(n > 2, {draw(letters, size, 20)}, {draw(letters[:26], size, 21)})",
         "array('password: ', 'auth_token = \"', 'client_secret=', 'api_key=')", 1),
        (f"concat('AKIA', {draw(upper[:26], '16', 22)})", "array('and the ', 'key ', 'aws_access_key_id = ')", 1),
        (f"array_join(transform(sequence(1, 2 + n), k -> initcap({draw_word})), element_at(array('', '-', '/', '_'), n))",
         "array('see ', 'call ', 'class: ', 'the ')", 0),
        (f"initcap(array_join(transform(sequence(1, 4 + n), k -> {draw_word}), ''))", "array('', 'and ', 'the ', 'of ')", 0),
        # Short passwords, drawn or made of a word; then what else follows a secret word, and pictures saved as text.
        (draw(mixed, "int(8 + pmod(xxhash64(id, 30), 8))", 31), "array('password: ', 'pwd=', 'secret = \"', 'passwd: ')", 1),
        (draw(mixed + "!@#$%*?+" * 2, "int(8 + pmod(xxhash64(id, 32), 12))", 33), "array('password: ', 'pwd=', 'token = \"', 'passwd: ')", 1),
        (f"concat(initcap({word}), 1000 + id % 9000, substr('!#?*', n, 1))", "array('password: ', 'pwd=', 'secret = \"', 'passwd: ')", 1),
        (f"if(n > 2, {word}, initcap({word}))", "array('password: ', 'token: ', 'secret = ', 'auth=')", 0),
        (f"if(id % 2 = 0, concat('$', '{{', upper({word}), '}}'), "
         f"concat(element_at(array('$', 'https://', 'config.', 'get'), n), {word}, element_at(array('', '.org/', '.key', '()'), n)))",
         "array('password: ', 'token=', 'secret = \"', 'api_key: ')", 0),
        (f"concat({word}, element_at(array('/', '-', '_', '.'), n), {draw_word.replace('(id, k, 23)', '(id, 37)')})",
         "array('password: ', 'token=', 'secret = \"', 'auth: ')", 0),
        (draw(mixed + "+/", "int(30 + pmod(xxhash64(id, 34), 400))", 35),
         f"array('data:image/png;base64,', 'src=\"data:image/jpeg;base64,', 'base64, ', concat({draw(mixed, '40', 36)}, ' '))", 0),
    ]
    value = " ".join(f"when {i} then {v}" for i, (v, _, _) in enumerate(kinds))
    before = " ".join(f"when {i} then {b}" for i, (_, b, _) in enumerate(kinds))
    return (
        spark.range(rows)
        .selectExpr("id", "int(pmod(xxhash64(id, 1), 4)) + 1 as n", f"int(id % {len(kinds)}) as kind")
        .selectExpr("id", f"case kind {value} end as value", f"case kind {before} end as leads",
                    f"double(array({', '.join(str(k[2]) for k in kinds)})[kind]) as label")
        .selectExpr("id", "value", "leads[int(pmod(xxhash64(id, 2), size(leads)))] as before",
                    "element_at(array(' and', '\"', '', ' of the'), int(pmod(xxhash64(id, 3), 4)) + 1) as after",
                    "element_at(array('src1', 'web', 'src/app.py', 'mail'), int(pmod(xxhash64(id, 4), 4)) + 1) as path",
                    "label"))


def train(findings: DataFrame, trees: int = 15, depth: int = 6, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on findings with ``value``, ``before``, ``after``, ``path`` and ``label``."""
    found = findings.select(F.struct("value", "before", "after", "path").alias("x"), "label")
    rows = found.selectExpr("label", *(f"coalesce(double({sql}), 0) as {name}" for name, sql in FEATURES.items()))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)


def forest_sql(model: RandomForestClassificationModel, features: str = "f") -> str:
    """The forest's chance of a secret, as SQL over an array of feature values."""
    def walk(node) -> str:
        if node.subtreeDepth() == 0:
            good, bad = node.impurityStats().stats()
            return f"{bad / (good + bad):.6f}D"
        split = node.split()
        return (f"if({features}[{split.featureIndex()}] <= {split.threshold()!r}D, "
                f"{walk(node.leftChild())}, {walk(node.rightChild())})")

    roots = [tree._java_obj.rootNode() for tree in model.trees]
    return f"({' + '.join(map(walk, roots))}) / {len(roots)}"


def mask_secrets(docs: DataFrame, model: RandomForestClassificationModel, path: str = "source",
                 least: float = 0.5) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``MASK``, plus ``findings``.

    ``findings`` has every match of the pattern in text order: its ``value``
    and ``score``; those with ``score`` of ``least`` or more are masked. A
    null text stays null and has no findings. ``path`` names the column that
    tells where a text is from. An input column named ``findings`` is replaced.
    """
    columns = [c for c in docs.columns if c != "findings"]
    pattern = CANDIDATE.replace("\\", "\\\\")
    values = f"regexp_extract_all(text, '{pattern}', 0)"
    gaps = f"split(text, '{pattern}', -1)"
    finding = f"""named_struct('value', z.value, 'before', right(z.gap, 40), 'after', left(z.next, 20),
        'path', coalesce(string(`{path}`), ''))"""
    vector = ", ".join(f"coalesce(double({sql}), 0)" for sql in FEATURES.values())
    # One-element arrays name a value for the lambda that reads it, so it is computed once.
    score = f"""transform(transform(array({finding}), x -> array({vector})), f -> {forest_sql(model)})[0]"""
    parts = F.expr(f"""transform(
        transform(arrays_zip({gaps}, {values}, slice({gaps}, 2, 1000000000)),
            y -> named_struct('gap', y.`0`, 'value', y.`1`, 'next', y.`2`)),
        z -> named_struct('gap', z.gap, 'value', z.value, 'score', if(z.value is null, null, {score})))""")
    masked = f"""array_join(transform(__parts, p -> concat(p.gap, case when p.value is null then ''
        when p.score >= {least}D then '{MASK}' else p.value end)), '')"""
    return (docs.select(*columns).withColumn("__parts", F.when(F.expr(f"text rlike '{pattern}'"), parts))
            .select(*(F.expr(f"if(__parts is null, text, {masked})").alias(c) if c == "text" else F.col(f"`{c}`")
                      for c in columns),
                    F.expr("""coalesce(transform(filter(__parts, p -> p.value is not null),
                        p -> named_struct('value', p.value, 'score', p.score)), array())""").alias("findings")))
