"""XMP sidecar documents: render, read back, merge, and refuse unsafe input."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from xmpforge.functions.xmp_reader import read_sidecar
from xmpforge.operators import sidecars

# Coordinates and rating of a public sample record with texts made up for the test, and the packet written for it.
RECORD = dict(Description="Two cats & a <box>", ImageDescription="Two cats & a <box>",
              DateTimeOriginal="1950:03:04 05:06:07.089+01:00", GPSLatitude=48.85341,
              GPSLongitude=2.3488, Rating=4, TagsList=["Animals/Cats", "Home"])
EXPECTED = (
    "<?xpacket begin='\ufeff' id='W5M0MpCehiHzreSzNTczkc9d'?>\n"
    "<x:xmpmeta xmlns:x='adobe:ns:meta/' x:xmptk='xmpforge 0.1'>\n"
    "<rdf:RDF xmlns:rdf='http://www.w3.org/1999/02/22-rdf-syntax-ns#'>\n"
    "\n <rdf:Description rdf:about=''\n  xmlns:dc='http://purl.org/dc/elements/1.1/'>\n"
    "  <dc:description>\n   <rdf:Alt>\n"
    "    <rdf:li xml:lang='x-default'>Two cats &amp; a &lt;box&gt;</rdf:li>\n"
    "   </rdf:Alt>\n  </dc:description>\n </rdf:Description>\n"
    "\n <rdf:Description rdf:about=''\n  xmlns:digiKam='http://www.digikam.org/ns/1.0/'>\n"
    "  <digiKam:TagsList>\n   <rdf:Seq>\n    <rdf:li>Animals/Cats</rdf:li>\n"
    "    <rdf:li>Home</rdf:li>\n   </rdf:Seq>\n  </digiKam:TagsList>\n </rdf:Description>\n"
    "\n <rdf:Description rdf:about=''\n  xmlns:exif='http://ns.adobe.com/exif/1.0/'>\n"
    "  <exif:DateTimeOriginal>1950-03-04T05:06:07.089+01:00</exif:DateTimeOriginal>\n"
    "  <exif:GPSLatitude>48,51.2046N</exif:GPSLatitude>\n"
    "  <exif:GPSLongitude>2,20.928E</exif:GPSLongitude>\n </rdf:Description>\n"
    "\n <rdf:Description rdf:about=''\n  xmlns:photoshop='http://ns.adobe.com/photoshop/1.0/'>\n"
    "  <photoshop:DateCreated>1950-03-04T05:06:07.089+01:00</photoshop:DateCreated>\n"
    " </rdf:Description>\n"
    "\n <rdf:Description rdf:about=''\n  xmlns:tiff='http://ns.adobe.com/tiff/1.0/'>\n"
    "  <tiff:ImageDescription>\n   <rdf:Alt>\n"
    "    <rdf:li xml:lang='x-default'>Two cats &amp; a &lt;box&gt;</rdf:li>\n"
    "   </rdf:Alt>\n  </tiff:ImageDescription>\n </rdf:Description>\n"
    "\n <rdf:Description rdf:about=''\n  xmlns:xmp='http://ns.adobe.com/xap/1.0/'>\n"
    "  <xmp:Rating>4</xmp:Rating>\n </rdf:Description>\n"
    "</rdf:RDF>\n</x:xmpmeta>\n<?xpacket end='w'?>\n")

# Made up for the test: a file another program wrote in compact layout, with
# properties the export does not manage and a second description language.
FOREIGN = b"""<?xml version="1.0" encoding="UTF-8"?>
<x:xmpmeta xmlns:x="adobe:ns:meta/" x:xmptk="Other Tool 2">
 <rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#">
  <rdf:Description rdf:about=""
    xmlns:dc="http://purl.org/dc/elements/1.1/"
    xmlns:xmp="http://ns.adobe.com/xap/1.0/"
    xmlns:lr="http://ns.adobe.com/lightroom/1.0/"
    xmlns:exif="http://ns.adobe.com/exif/1.0/"
    xmp:Label="Red" xmp:Rating="3"
    exif:DateTimeOriginal="2001-02-03T04:05:06.000+00:00">
   <dc:description>
    <rdf:Alt>
     <rdf:li xml:lang="x-default">old text</rdf:li>
     <rdf:li xml:lang="fr">texte ancien</rdf:li>
    </rdf:Alt>
   </dc:description>
   <lr:hierarchicalSubject>
    <rdf:Bag>
      <rdf:li>A|B</rdf:li>
    </rdf:Bag>
   </lr:hierarchicalSubject>
  </rdf:Description>
 </rdf:RDF>
</x:xmpmeta>
"""

REC_SCHEMA = ("id string, SourceFile string, Description string, ImageDescription string, "
              "DateTimeOriginal string, GPSLatitude double, GPSLongitude double, Rating int, "
              "TagsList array<string>")
STORE_SCHEMA = "path string, content binary, size bigint, modifiedAt timestamp"


def _records(spark, rows):
    return spark.createDataFrame(rows, REC_SCHEMA)


def _store(spark, files):
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, c, len(c), now) for p, c in files.items()], STORE_SCHEMA)


def _row(path, rec, rid="a1"):
    return (rid, path, rec["Description"], rec["ImageDescription"], rec["DateTimeOriginal"],
            rec["GPSLatitude"], rec["GPSLongitude"], rec["Rating"], rec["TagsList"])


def _staged(spark, recs, files):
    winners = sidecars.path_winners(_records(spark, recs), F.col("id"))
    return sidecars.staged_merge(winners, sidecars.parse_store(_store(spark, files)))


def test_render_golden(spark):
    winners = sidecars.path_winners(_records(spark, [_row("/x/a.jpg.xmp", RECORD)]), F.col("id"))
    content = sidecars.render_sidecars(winners).collect()[0]["content"]
    assert content.decode("utf-8") == EXPECTED
    back = read_sidecar(content)
    assert back["status"] == "ok"
    assert back["Description"] == RECORD["Description"]
    assert back["TagsList"] == RECORD["TagsList"]
    assert back["DateCreated"] == "1950-03-04T05:06:07.089+01:00"
    assert back["GPSLongitudeText"] == "2,20.928E"
    assert back["Rating"] == 4


def test_reader_statuses():
    # The broken, declared and re-encoded documents below are made up for the test.
    assert read_sidecar(b"")["status"] == "empty"
    assert read_sidecar(b"<a><b></a>")["status"] == "not_well_formed"
    assert read_sidecar(b"\xff\xfe\x00<x:xmpmeta>\x00junk")["status"] == "not_well_formed"
    assert read_sidecar(b" ")["status"] == "not_well_formed"
    dtd = b'<?xml version="1.0"?><!DOCTYPE x [<!ENTITY e "boom">]><x>&e;</x>'
    assert read_sidecar(dtd)["status"] == "dtd"
    bom_crlf = b"\xef\xbb\xbf" + EXPECTED.encode("utf-8").replace(b"\n", b"\r\n")
    parsed = read_sidecar(bom_crlf)
    assert parsed["status"] == "ok" and parsed["Rating"] == 4


def test_merge_keeps_foreign_content_and_is_stable(spark):
    rec = dict(RECORD, Rating=None, TagsList=None)
    staged = _staged(spark, [_row("/x/a.jpg.xmp", rec)], {"/x/a.jpg.xmp": FOREIGN})
    row = staged.collect()[0]
    merged = read_sidecar(row["content"])
    assert merged["Description"] == RECORD["Description"]
    assert merged["Rating"] == 3                      # null in the record: old value kept
    assert merged["DescriptionOther"] == "    <rdf:li xml:lang='fr'>texte ancien</rdf:li>\n"
    assert {(f["namespace"], f["name"]) for f in merged["foreign"]} == {
        ("http://ns.adobe.com/xap/1.0/", "Label"),
        ("http://ns.adobe.com/lightroom/1.0/", "hierarchicalSubject")}
    assert "<rdf:li>A|B</rdf:li>" in row["content"].decode("utf-8")
    # Merging the same record into the merged file gives the same bytes: a no-op.
    again = _staged(spark, [_row("/x/a.jpg.xmp", rec)], {"/x/a.jpg.xmp": row["content"]})
    assert again.collect()[0]["content"] == row["content"]
    assert sidecars.sidecar_drift(again).count() == 0


def test_winner_is_greatest_id(spark):
    other = dict(RECORD, Description="second", ImageDescription="second")
    recs = [_row("/x/s.xmp", RECORD, "a1"), _row("/x/s.xmp", other, "a2")]
    winners = sidecars.path_winners(_records(spark, recs), F.col("id")).collect()
    assert len(winners) == 1 and winners[0]["w_Description"] == "second"


text = st.text(alphabet=st.one_of(st.characters(blacklist_categories=("Cs", "Cc")),
                                  st.sampled_from("\t\n\r")), max_size=20)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), text),
                          st.one_of(st.none(), st.lists(text, max_size=4)),
                          st.one_of(st.none(), st.integers(-1, 5)),
                          st.one_of(st.none(), st.floats(-90, 90))),
                min_size=1, max_size=8))
def test_extract_after_render_returns_the_record(spark, rows):
    recs = []
    for i, (desc, tags, rating, lat) in enumerate(rows):
        recs.append((f"a{i}", f"/p/{i}.xmp", desc, desc, None, lat, None, rating,
                     sorted(tags) if tags is not None else None))
    staged = _staged(spark, recs, {})
    by_path = {r["path"]: r for r in staged.collect()}
    for rid, path, desc, _, _, lat, _, rating, tags in recs:
        row = by_path[path]
        back = read_sidecar(row["content"])
        assert back["Description"] == desc
        assert back["TagsList"] == tags
        assert back["Rating"] == rating
        assert back["GPSLatitude"] == row["GPSLatitude"]


def test_few_parsed_documents_are_held_at_once():
    rows = 3 * sidecars.PARSE_ROWS + 1
    batch = pa.RecordBatch.from_pydict({"path": [f"/{i}" for i in range(rows)], "size": [0] * rows,
                                        "content_sha": [""] * rows, "content": [b""] * rows})
    parsed = list(sidecars._parse_batches([batch]))
    assert [b.num_rows for b in parsed] == [sidecars.PARSE_ROWS] * 3 + [1]
    assert [p for b in parsed for p in b.column("path").to_pylist()] == batch.column("path").to_pylist()
