"""Writing XMP sidecar documents as native Spark expressions.

A document is one packet with a ``rdf:Description`` block per namespace that
has values, in the order dc, digiKam, exif, photoshop, tiff, xmp, followed by
the foreign properties a merge keeps. The whole document is one SQL string
expression, so rendering stays inside whole-stage code generation: no Python
runs per row.
"""

from __future__ import annotations

from xmpforge.functions.sqltext import lit
from xmpforge.functions.text import xml_attr_sql, xml_text_sql

# x:xmptk written into new documents. Merged documents keep the toolkit name
# of the stored file, so rewriting an unchanged file gives the same bytes.
TOOLKIT = "xmpforge 0.1"

# Packet wrapper of the XMP sidecar layout (the begin attribute holds U+FEFF).
PACKET_BEGIN = "<?xpacket begin='\ufeff' id='W5M0MpCehiHzreSzNTczkc9d'?>\n"
PACKET_END = "</rdf:RDF>\n</x:xmpmeta>\n<?xpacket end='w'?>\n"
RDF_OPEN = "<rdf:RDF xmlns:rdf='http://www.w3.org/1999/02/22-rdf-syntax-ns#'>\n"
META_OPEN = "<x:xmpmeta xmlns:x='adobe:ns:meta/' x:xmptk='"
META_CLOSE = "'>\n"
NL = "\n"
LI_CLOSE = "</rdf:li>\n"
BLOCK_CLOSE = " </rdf:Description>\n"

# Namespace prefixes and URIs of the managed properties, in block order.
NAMESPACES = (
    ("dc", "http://purl.org/dc/elements/1.1/"),
    ("digiKam", "http://www.digikam.org/ns/1.0/"),
    ("exif", "http://ns.adobe.com/exif/1.0/"),
    ("photoshop", "http://ns.adobe.com/photoshop/1.0/"),
    ("tiff", "http://ns.adobe.com/tiff/1.0/"),
    ("xmp", "http://ns.adobe.com/xap/1.0/"),
)
_URI = dict(NAMESPACES)


def _block(prefix: str, body: str) -> str:
    """A namespace block around ``body`` (null when ``body`` is null)."""
    head = f"\n <rdf:Description rdf:about=''\n  xmlns:{prefix}='{_URI[prefix]}'>\n"
    return f"concat({lit(head)}, {body}, {lit(BLOCK_CLOSE)})"


def _simple(qname: str, value: str) -> str:
    """``  <qname>value</qname>\\n``, or '' when the value is null."""
    return (f"coalesce(concat({lit(f'  <{qname}>')}, {xml_text_sql(value)}, "
            f"{lit(f'</{qname}>' + NL)}), '')")


def _alt(qname: str, default: str, others: str) -> str:
    """An rdf:Alt property: the x-default item, then pre-rendered other languages."""
    item_open = lit("    <rdf:li xml:lang='x-default'>")
    first = (f"coalesce(concat({item_open}, {xml_text_sql(default)}, "
             f"{lit(LI_CLOSE)}), '')")
    opening = lit(f"  <{qname}>\n   <rdf:Alt>\n")
    closing = lit(f"   </rdf:Alt>\n  </{qname}>\n")
    return (f"CASE WHEN {default} IS NOT NULL OR {others} IS NOT NULL THEN "
            f"concat({opening}, {first}, coalesce({others}, ''), {closing}) END")


def _seq(qname: str, items: str) -> str:
    lis = (f"array_join(transform({items}, v -> concat({lit('    <rdf:li>')}, "
           f"{xml_text_sql('v')}, {lit(LI_CLOSE)})), '')")
    opening = lit(f"  <{qname}>\n   <rdf:Seq>\n")
    closing = lit(f"   </rdf:Seq>\n  </{qname}>\n")
    return f"CASE WHEN {items} IS NOT NULL THEN concat({opening}, {lis}, {closing}) END"


def _non_empty(text: str) -> str:
    return f"nullif({text}, '')"


def render_document_sql(description: str, image_description: str, tags: str,
                        date_time_original: str, latitude_text: str, longitude_text: str,
                        date_created: str, rating_text: str,
                        description_other: str = "CAST(NULL AS STRING)",
                        image_description_other: str = "CAST(NULL AS STRING)",
                        foreign_xml: str = "CAST(NULL AS STRING)",
                        toolkit: str = "CAST(NULL AS STRING)") -> str:
    """SQL for the UTF-8 bytes of one XMP packet.

    Arguments are SQL expressions. Date and GPS arguments are already in XMP
    text form. The optional ones carry what a merge keeps from the stored
    file: pre-rendered ``rdf:li`` lines of other languages, a pre-rendered
    foreign block and the stored toolkit name (this library's when null).
    """
    exif_body = _non_empty(
        f"concat({_simple('exif:DateTimeOriginal', date_time_original)}, "
        f"{_simple('exif:GPSLatitude', latitude_text)}, "
        f"{_simple('exif:GPSLongitude', longitude_text)})")
    blocks = ", ".join([
        _block("dc", _alt("dc:description", description, description_other)),
        _block("digiKam", _seq("digiKam:TagsList", tags)),
        _block("exif", exif_body),
        _block("photoshop", _non_empty(_simple("photoshop:DateCreated", date_created))),
        _block("tiff", _alt("tiff:ImageDescription", image_description,
                            image_description_other)),
        _block("xmp", _non_empty(_simple("xmp:Rating", rating_text))),
        f"concat({lit(NL)}, {foreign_xml})",
    ])
    header = (f"concat({lit(PACKET_BEGIN + META_OPEN)}, "
              f"{xml_attr_sql(f'coalesce({toolkit}, {lit(TOOLKIT)})')}, "
              f"{lit(META_CLOSE + RDF_OPEN)})")
    return (f"encode(concat({header}, concat_ws('', {blocks}), {lit(PACKET_END)}), 'UTF-8')")
