"""Ready-made jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
``labels`` marks some documents with ``quality`` 1 (good) or 0; ``benchmark`` has ``item_id`` and ``text``. Tokenizer files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmpforge.llm import bpe, licences, neighbours, packing, pieces, quality, search, secrets, simhash, substrings
from xmpforge.session import ship_package
from xmpforge.sources.catalog import table_path

# Documents with this remainder of the id's checksum are never trained on.
HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel:
    """A ranking fitted on the labels that are not held out."""
    ship_package(spark)
    return quality.train(docs, read_table(spark, root, "labels").where(f"not ({HELD_OUT})"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document: ``score`` from 0 to 1, ``predicted`` 1 from 0.7 on."""
    docs = read_table(spark, root, "documents")
    scored = quality.with_scores(docs.select("doc_id", "text"), quality_model(spark, docs, root))
    return scored.selectExpr("doc_id", f"coalesce({HELD_OUT}, false) as held_out", "score",
                             f"int(score >= {quality.ACCEPTED}D) as predicted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into windows of 2048 tokens."""
    ship_package(spark)
    pieces = packing.pack(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def masked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the credentials found in its text and a digest of the text without them."""
    model = secrets.train(secrets.labelled_findings(spark))
    masked = secrets.mask_secrets(read_table(spark, root, "documents").select("doc_id", "source", "text"), model)
    return masked.selectExpr(
        "doc_id", "size(findings) as n_candidates",
        "transform(filter(findings, f -> f.score >= 0.5D), f -> f.value) as secrets",
        "sha2(text, 256) as masked_sha256")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near duplicates."""
    ship_package(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    ship_package(spark)
    kept = substrings.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.expr(r"trim(regexp_replace(coalesce(text, ''), '[\\x09-\\x0D ]+', ' '))")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text they decode to."""
    ship_package(spark)
    docs, tokenizer = read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph that puts a document under a licence, with the licence's family."""
    docs = read_table(spark, root, "documents")
    return licences.find_licences(docs, licences.train(docs))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by cosine."""
    ship_package(spark)
    return neighbours.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    ship_package(spark)
    docs, model = read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(docs.select("doc_id", "text"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    ship_package(spark)
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
