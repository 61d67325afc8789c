"""Reading XMP sidecar bytes into the export's managed fields.

This is the only per-document Python in the library: Spark's XML functions
ignore namespace URIs and stop on malformed input, while sidecars written by
other programs use either element or compact attribute layout and must be
matched by namespace URI and local name. :func:`read_sidecar` runs inside
``mapInPandas`` batches (see ``xmpforge.operators.sidecars``); it parses one
document with expat, refuses document type declarations before any entity
is expanded, and returns plain values.

Besides the eight managed properties it returns what a merge must keep:
description alternatives in other languages and every foreign property,
re-serialized as one canonical ``rdf:Description`` block. The block is a
fixed function of the parsed tree, so reading a merged document and writing
it again gives the same bytes.
"""

from __future__ import annotations

import functools
import re
import xml.etree.ElementTree as ET
from xml.parsers import expat

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XML_NS = "http://www.w3.org/XML/1998/namespace"
XMP_META = "adobe:ns:meta/"
DC = "http://purl.org/dc/elements/1.1/"
DIGIKAM = "http://www.digikam.org/ns/1.0/"
EXIF = "http://ns.adobe.com/exif/1.0/"
PHOTOSHOP = "http://ns.adobe.com/photoshop/1.0/"
TIFF = "http://ns.adobe.com/tiff/1.0/"
XMP = "http://ns.adobe.com/xap/1.0/"

# The properties an export writes, as (namespace URI, local name).
MANAGED = {
    (DC, "description"): "Description",
    (TIFF, "ImageDescription"): "ImageDescription",
    (DIGIKAM, "TagsList"): "TagsList",
    (EXIF, "DateTimeOriginal"): "DateTimeOriginal",
    (EXIF, "GPSLatitude"): "GPSLatitude",
    (EXIF, "GPSLongitude"): "GPSLongitude",
    (PHOTOSHOP, "DateCreated"): "DateCreated",
    (XMP, "Rating"): "Rating",
}
ALT_FIELDS = ("Description", "ImageDescription")
BOM = b"\xef\xbb\xbf"
GPS_TEXT = re.compile(r"^\s*([0-9]+),([0-9]+(?:\.[0-9]*)?)([NSEW])\s*$")


class DoctypeFound(Exception):
    """The document declares a document type (entities may follow)."""


def _split(name: str) -> tuple[str, str]:
    uri, _, local = name.rpartition(" ")
    return uri, local


def _parse(content: bytes):
    """Parse to an ElementTree root plus the document's prefix for each URI."""
    if content.startswith(BOM):
        content = content[len(BOM):]
    builder = ET.TreeBuilder()
    prefixes: dict[str, str] = {}
    parser = expat.ParserCreate(encoding="UTF-8", namespace_separator=" ")

    def doctype(*_args):
        raise DoctypeFound()

    def start_ns(prefix, uri):
        prefixes.setdefault(uri, prefix or "")

    def start(name, attrs):
        tag = _clark(name)
        builder.start(tag, {_clark(k): v for k, v in attrs.items()})

    def end(name):
        builder.end(_clark(name))

    parser.StartDoctypeDeclHandler = doctype
    parser.StartNamespaceDeclHandler = start_ns
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = builder.data
    parser.Parse(content, True)
    return builder.close(), prefixes


@functools.lru_cache(maxsize=4096)
def _clark(name: str) -> str:
    uri, local = _split(name)
    return f"{{{uri}}}{local}" if uri else local


@functools.lru_cache(maxsize=4096)
def _qname(tag: str) -> tuple[str, str]:
    if tag.startswith("{"):
        uri, local = tag[1:].split("}", 1)
        return uri, local
    return "", tag


def _text(el: ET.Element) -> str:
    return "".join(el.itertext())


def gps_degrees(text: str | None) -> float | None:
    """'D,M' plus hemisphere to signed decimal degrees (S and W negative)."""
    if text is None:
        return None
    m = GPS_TEXT.match(text)
    if not m:
        return None
    value = float(m.group(1)) + float(m.group(2)) / 60.0
    return -value if m.group(3) in "SW" else value


def rating_value(text: str | None) -> int | None:
    """A whole number that fits a 32-bit column; anything else is null."""
    try:
        value = float((text or "").strip())
    except ValueError:
        return None
    return int(value) if value.is_integer() and abs(value) < 2 ** 31 else None


def _alternatives(el: ET.Element) -> tuple[str | None, list[tuple[str | None, str]]]:
    """x-default text and the other (language, text) items of an rdf:Alt property."""
    default, others = None, []
    container = next((c for c in el if _qname(c.tag)[0] == RDF
                      and _qname(c.tag)[1] in ("Alt", "Bag", "Seq")), None)
    if container is None:
        return _text(el), others
    for li in container:
        if _qname(li.tag) != (RDF, "li"):
            continue
        lang = li.get(f"{{{XML_NS}}}lang")
        if lang == "x-default" and default is None:
            default = _text(li)
        else:
            others.append((lang, _text(li)))
    return default, others


def _items(el: ET.Element) -> list[str] | None:
    container = next((c for c in el if _qname(c.tag)[0] == RDF
                      and _qname(c.tag)[1] in ("Seq", "Bag", "Alt")), None)
    if container is None:
        return None
    return [_text(li) for li in container if _qname(li.tag) == (RDF, "li")]


# --- canonical serialization of foreign content ----------------------------

def _escape_text(s: str) -> str:
    return (s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace("\r", "&#xD;"))


def _escape_attr(s: str) -> str:
    return (_escape_text(s).replace("'", "&apos;").replace("\t", "&#x9;")
            .replace("\n", "&#xA;"))


class _Prefixes:
    """Prefix choice for serialized foreign content: the document's own, made unique."""

    def __init__(self, doc_prefixes: dict[str, str]):
        self.doc = doc_prefixes
        self.used: dict[str, str] = {}   # uri -> prefix

    def of(self, uri: str) -> str:
        if uri == XML_NS:
            return "xml"
        if uri in self.used:
            return self.used[uri]
        base = self.doc.get(uri) or "ns"
        taken = set(self.used.values()) | {"xml", "rdf", "x"}
        prefix, n = base, 1
        while prefix in taken and not (prefix == "rdf" and uri == RDF):
            n += 1
            prefix = f"{base}{n}"
        self.used[uri] = prefix
        return prefix

    def name(self, tag: str) -> str:
        uri, local = _qname(tag)
        return f"{self.of(uri)}:{local}" if uri else local


def _serialize(el: ET.Element, p: _Prefixes) -> str:
    name = p.name(el.tag)
    attrs = "".join(f" {p.name(k)}='{_escape_attr(v)}'" for k, v in el.attrib.items())
    inner = _escape_text(el.text or "")
    for child in el:
        inner += _serialize(child, p) + _escape_text(child.tail or "")
    if not len(el) and not el.text:
        return f"<{name}{attrs}/>"
    return f"<{name}{attrs}>{inner}</{name}>"


def _foreign_block(attrs: list[tuple[str, str]], elements: list[ET.Element],
                   doc_prefixes: dict[str, str]) -> str | None:
    """One rdf:Description block holding every foreign property, or None."""
    if not attrs and not elements:
        return None
    p = _Prefixes(doc_prefixes)
    p.used[RDF] = "rdf"
    attr_text = "".join(f"\n  {p.name(k)}='{_escape_attr(v)}'" for k, v in attrs)
    body = "".join(f"  {_serialize(e, p)}\n" for e in elements)
    decls = "".join(f"\n  xmlns:{pre}='{_escape_attr(uri)}'"
                    for uri, pre in sorted(p.used.items(), key=lambda kv: kv[1])
                    if uri not in (RDF, XML_NS))
    head = f" <rdf:Description rdf:about=''{decls}{attr_text}"
    if not elements:
        return head + "/>\n"
    return f"{head}>\n{body} </rdf:Description>\n"


def _alt_items(items: list[tuple[str | None, str]]) -> str | None:
    if not items:
        return None
    out = []
    for lang, text in items:
        lang_attr = "" if lang is None else f" xml:lang='{_escape_attr(lang)}'"
        out.append(f"    <rdf:li{lang_attr}>{_escape_text(text)}</rdf:li>\n")
    return "".join(out)


EMPTY_FIELDS = {
    "Description": None, "ImageDescription": None, "DateTimeOriginal": None,
    "DateCreated": None, "GPSLatitude": None, "GPSLongitude": None,
    "GPSLatitudeText": None, "GPSLongitudeText": None, "Rating": None, "RatingText": None,
    "TagsList": None, "DescriptionOther": None, "ImageDescriptionOther": None,
    "foreign": [], "foreign_xml": None, "toolkit": None,
}


def read_sidecar(content: bytes | None) -> dict:
    """Managed fields, preserved content and a status for one sidecar's bytes.

    ``status`` is 'empty' (zero bytes), 'ok', 'dtd' (a document type
    declaration is present) or 'not_well_formed' (not well-formed UTF-8 XML).
    Null content is 'unreadable'. Only 'ok' documents carry values.
    """
    out = dict(EMPTY_FIELDS, foreign=[])
    if content is None:
        return dict(out, status="unreadable")
    if len(content) == 0:
        return dict(out, status="empty")
    try:
        root, prefixes = _parse(bytes(content))
    except DoctypeFound:
        return dict(out, status="dtd")
    except (expat.ExpatError, ValueError):
        status = "dtd" if b"<!DOCTYPE" in content else "not_well_formed"
        return dict(out, status=status)
    out["status"] = "ok"
    if _qname(root.tag) == (XMP_META, "xmpmeta"):
        out["toolkit"] = root.get(f"{{{XMP_META}}}xmptk")
    descriptions = [root] if _qname(root.tag) == (RDF, "Description") else []
    descriptions += root.findall(f".//{{{RDF}}}Description")
    seen: set[tuple[str, str]] = set()
    foreign_attrs: list[tuple[str, str]] = []
    foreign_elems: list[ET.Element] = []
    foreign_keys: list[tuple[str, str]] = []
    others: dict[str, list] = {"Description": [], "ImageDescription": []}

    def note_foreign(key: tuple[str, str]) -> None:
        if key not in foreign_keys:
            foreign_keys.append(key)

    kept: set[ET.Element] = set()  # descriptions inside a foreign property, which keeps them whole
    for desc in descriptions:
        for k, v in desc.attrib.items():
            key = _qname(k)
            if key == (RDF, "about"):
                continue
            field = MANAGED.get(key)
            if field is None:
                # An attribute can appear once on the rewritten element: first wins.
                if desc not in kept and all(k != name for name, _ in foreign_attrs):
                    foreign_attrs.append((k, v))
                note_foreign(key)
            elif key not in seen:
                seen.add(key)
                _set_simple(out, field, v)
        for child in desc:
            key = _qname(child.tag)
            field = MANAGED.get(key)
            if field is None:
                if desc not in kept:
                    foreign_elems.append(child)
                kept.update(child.iter(f"{{{RDF}}}Description"))
                note_foreign(key)
                continue
            if key in seen:
                continue
            seen.add(key)
            if field in ALT_FIELDS:
                default, other = _alternatives(child)
                out[field] = default
                others[field] = other
            elif field == "TagsList":
                out["TagsList"] = _items(child)
            else:
                _set_simple(out, field, _text(child))
    out["DescriptionOther"] = _alt_items(others["Description"])
    out["ImageDescriptionOther"] = _alt_items(others["ImageDescription"])
    out["foreign"] = [{"namespace": u, "name": n} for u, n in foreign_keys]
    out["foreign_xml"] = _foreign_block(foreign_attrs, foreign_elems, prefixes)
    return out


def _set_simple(out: dict, field: str, value: str) -> None:
    if field in ("GPSLatitude", "GPSLongitude"):
        out[field + "Text"] = value
        out[field] = gps_degrees(value)
    elif field == "Rating":
        out["RatingText"] = value
        out["Rating"] = rating_value(value)
    elif field == "TagsList":
        out["TagsList"] = [value]
    else:
        out[field] = value
