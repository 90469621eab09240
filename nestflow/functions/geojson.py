"""WKT text to GeoJSON geometry objects, as Spark column expressions.

Locations arrive as WKT (``POINT(17.1 48.15)``, ``POLYGON((0 0,4 0,4 4,0 0))``,
...).  The conversion is done with Spark's regular expressions, ``split`` and
higher-order ``transform`` so it stays on the JVM: every type is parsed by the
depth of its coordinate nesting, numbers are rounded to 9 decimal places, and
the result is GeoJSON text (or a ``variant`` holding it, for embedding into a
document struct without double encoding).

Positions keep WKT order ``[x, y]`` or ``[x, y, z]``; no ``crs`` or ``bbox``
member is written.  Keywords ignore case, white space between tokens is free, and
a prefix such as ``SRID=4326;`` is skipped.  M values and empty members are left out.  A collection is read as a row of simple geometries,
brackets and commas, so collections may be nested at any depth; a member of
unknown type stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WKT keyword -> GeoJSON "type" member.
GEOJSON_TYPES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
    "GEOMETRYCOLLECTION": "GeometryCollection",
}

DECIMALS = 9

# Separators put in place of ")),((" between polygons and "),(" between rings.
# Splitting on one plain character needs no regular expression per value.
_POLYGON_SEP = "#"
_RING_SEP = ";"

# A collection's parts: the start of a collection, an empty geometry, a geometry
# with its coordinates (up to three brackets deep), a closing bracket, a comma.
_OPEN = r"GEOMETRYCOLLECTION\s*(?:ZM|Z|M)?\s*\("
_COORDINATES = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_PARTS = rf"(?i){_OPEN}|[A-Z]+\s*(?:ZM|Z|M)?\s+EMPTY|[A-Z]+(?:\s+(?:ZM|Z|M))?\s*{_COORDINATES}|\)|,"


# What may stand before the keyword.
_PREFIX = r"(?i)^\s*(?:SRID\s*=\s*\d+\s*;\s*)?"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _keyword(wkt: Column) -> Column:
    # A dimension tag (Z, M, ZM) may follow the keyword with or without a space.
    return F.upper(F.regexp_extract(wkt, _PREFIX + r"([a-z]+?)\s*(?:zm|z|m)?\s*(?:\(|empty)", 1))


def _body(wkt: Column) -> Column:
    """From the first opening parenthesis to the last closing one, white space normalised.

    Runs of white space become one space, and none is left next to a
    parenthesis or a comma: ``( (0  0 , 1 1) )`` becomes ``((0 0,1 1))``.
    """
    body = F.regexp_extract(wkt, r"(?s)(\(.*\))", 1)
    for empty in (r"(?i)EMPTY\s*,\s*|,\s*EMPTY(?=\s*\))", r"(?i)^\(\s*EMPTY\s*\)$"):
        body = F.regexp_replace(body, empty, "")
    return F.regexp_replace(F.regexp_replace(body, r"\s+", " "), r" ?([(),]) ?", "$1")


def _position(t: Column) -> Column:
    """``x y`` or ``x y z`` (no parentheses) as an array of rounded doubles."""
    return F.transform(F.split(t, " "), lambda n: F.round(n.try_cast("double"), DECIMALS))


def _without_m(wkt: Column, body: Column) -> Column:
    """The body of an M or ZM geometry without the last number of each position."""
    tagged = wkt.rlike(_PREFIX + r"[a-z]+?\s*z?m\s*\(")
    return F.when(tagged, F.regexp_replace(body, r" [^ ,()]+(?=[,)])", "")).otherwise(body)


def _position_list(t: Column) -> Column:
    """Positions separated by commas; parentheses around single positions are dropped."""
    return F.transform(F.split(F.translate(t, "()", ""), ","), _position)


def _ring_list(t: Column) -> Column:
    """``((ring),(ring))``: a list of position lists."""
    inner = F.regexp_replace(t, r"^\(\(|\)\)$", "")
    return F.transform(F.split(F.replace(inner, F.lit("),("), F.lit(_RING_SEP)), _RING_SEP), _position_list)


def _polygon_list(t: Column) -> Column:
    """``(((ring),(ring)),((ring)))``: a list of ring lists."""
    inner = F.regexp_replace(t, r"^\(\(\(|\)\)\)$", "")
    polygons = F.split(F.replace(inner, F.lit(")),(("), F.lit(_POLYGON_SEP)), _POLYGON_SEP)
    return F.transform(polygons, lambda p: _ring_list(F.concat(F.lit("(("), p, F.lit("))"))))


def _type_name(kw: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in GEOJSON_TYPES.items() for x in pair])
    return F.element_at(names, kw)


def _simple_geojson_text(wkt: Column) -> Column:
    """GeoJSON text of one geometry that is not a collection (null if unknown)."""
    kw = _keyword(wkt)
    body = _without_m(wkt, _body(wkt))
    coordinates = (
        F.when(body == "", F.lit("[]"))
        .when(kw == "POINT", F.to_json(_position(F.translate(body, "()", ""))))
        .when(kw.isin("LINESTRING", "MULTIPOINT"), F.to_json(_position_list(body)))
        .when(kw.isin("POLYGON", "MULTILINESTRING"), F.to_json(_ring_list(body)))
        .when(kw == "MULTIPOLYGON", F.to_json(_polygon_list(body)))
    )
    return F.concat(F.lit('{"type":"'), _type_name(kw), F.lit('","coordinates":'), coordinates, F.lit("}"))


def _collection_geojson_text(wkt: Column) -> Column:
    def part(token: Column) -> Column:
        start = F.upper(F.substring(token, 1, 18)) == "GEOMETRYCOLLECTION"
        return (
            F.when(token == ",", token)
            .when(token == ")", "]}")
            .when(start & token.endswith("("), '{"type":"GeometryCollection","geometries":[')
            .when(start, '{"type":"GeometryCollection","geometries":[]}')
            .otherwise(F.coalesce(_simple_geojson_text(token), F.raise_error(F.concat(F.lit("unknown geometry: "), token))))
        )

    return F.array_join(F.transform(F.regexp_extract_all(wkt, F.lit(_PARTS), 0), part), "")


def geojson_type(col: Column | str) -> Column:
    """The GeoJSON ``type`` of a WKT geometry, or null for an unknown keyword."""
    return _type_name(_keyword(_c(col)))


def wkt_to_geojson_text(col: Column | str) -> Column:
    """GeoJSON text of a WKT geometry; null stays null."""
    wkt = _c(col)
    kw = _keyword(wkt)
    return F.when(kw == "GEOMETRYCOLLECTION", _collection_geojson_text(wkt)).otherwise(
        _simple_geojson_text(wkt)
    )


def wkt_to_geojson(col: Column | str) -> Column:
    """The GeoJSON geometry as a ``variant``, ready to nest inside a document.

    Serialising a struct that holds this value writes the geometry as a JSON
    object, not as a quoted string.
    """
    return F.parse_json(wkt_to_geojson_text(col))


def has_z(col: Column | str) -> Column:
    """True when a position of the converted geometry carries a third number."""
    return wkt_to_geojson_text(col).rlike(r"\[[^\[\],]+,[^\[\],]+,[^\[\],]+\]")


def _list_of(item: str) -> str:
    # Possessive, so that a list of any length is read in a loop and never tried again.
    return rf"\(\s*+(?:{item})(?:\s*+,\s*+(?:{item}))*+\s*+\)"


def _simple_shapes() -> str:
    """Pattern of every convertible geometry but collections, with equally many numbers in each position."""
    number = r"[-+]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:E[-+]?+\d++)?+"
    shapes = []
    for tag, more in (("", 1), (r"(?:\s*+[ZM])?+", 2), (r"(?:\s*+ZM)?+", 3)):
        position = rf"{number}(?:\s++{number}){{{more}}}"
        positions = _list_of(position)
        lines = _list_of(f"{positions}|EMPTY")
        coordinates = {
            "POINT": rf"\(\s*+{position}\s*+\)",
            "LINESTRING": positions,
            "POLYGON": lines,
            "MULTIPOINT": _list_of(rf"{position}|\(\s*+{position}\s*+\)|EMPTY"),
            "MULTILINESTRING": lines,
            "MULTIPOLYGON": _list_of(f"{lines}|EMPTY"),
        }
        shapes += [rf"{keyword}{tag}\s*+{text}" for keyword, text in coordinates.items()]
    names = "|".join(GEOJSON_TYPES)
    return rf"(?i)\b(?:{'|'.join(shapes)}|(?:{names})(?:\s*+(?:ZM|Z|M))?+\s++EMPTY\b)"


_SHAPES = _simple_shapes()
_COLLECTION_OF_SHAPES = r"(?i)\bGEOMETRYCOLLECTION(?:\s*+(?:ZM|Z|M))?+\s*+" + _list_of("@")


def is_convertible(col: Column | str) -> Column:
    """True when the text is WKT that can become GeoJSON; only its form is judged.

    Simple geometries are replaced by a mark, then the innermost collections of marks, as often as there are
    collections; one mark must be left.
    """
    wkt = _c(col)
    marked = F.regexp_replace(F.regexp_replace(F.replace(wkt, F.lit("@"), F.lit("?")), _PREFIX, ""), _SHAPES, "@")
    turns = F.sequence(F.lit(0), F.regexp_count(marked, F.lit(r"(?i)GEOMETRYCOLLECTION")))
    left = F.aggregate(turns, marked, lambda text, _: F.regexp_replace(text, _COLLECTION_OF_SHAPES, "@"))
    return F.regexp_replace(left, r"\s+", "") == "@"


def point_coordinates(col: Column | str) -> Column:
    """``struct<lon, lat>`` for a two-dimensional POINT, else null."""
    wkt = _c(col)
    body = _without_m(wkt, _body(wkt))
    position = _position(F.translate(body, "()", ""))
    is_2d_point = (_keyword(wkt) == "POINT") & (body != "") & (F.size(position) == 2)
    return F.when(
        is_2d_point,
        F.struct(position.getItem(0).alias("lon"), position.getItem(1).alias("lat")),
    )
