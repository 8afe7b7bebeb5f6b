"""All metadata that a section carries: annotations and nested values of its blocks.

`@key value` pairs may share a line, and a yaml, json or json5 block may nest mappings
and lists. Every value becomes one row with the path that leads to it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.sqlexpr import lit, own_code_blocks
from casebook.functions.structured import block_scalars

#: One `@key value` pair of a line; a value that starts with @ is the next pair.
PAIR_RE = r"(?<!\S)@([\p{L}\p{N}_]+)(?:\s+(?!@)(\S+))?"

_ENTRY = "array<struct<source: string, source_no: int, item_no: int, path: string, value: string>>"
_VALUES = pa.list_(pa.struct([("source", pa.string()), ("source_no", pa.int32()), ("item_no", pa.int32()),
                              ("path", pa.string()), ("value", pa.string())]))


def _clean(text: str | None) -> str | None:
    """Half of a surrogate pair becomes a question mark."""
    return text if text is None or text.isascii() else text.encode("utf-8", "replace").decode()


def _block_values(blocks: pa.Array) -> pa.Array:
    def values(section: list[dict] | None) -> list[tuple]:
        out = []
        for number, block in enumerate(section or [], 1):
            if block["language"] is None:
                continue
            found = block_scalars(block["language"], block["code"] or "")
            if found is None:       # an invalid block: no item and no path
                out.append(("block", number, None, None, None))
            else:
                out += [("block", number, i, _clean(p), _clean(v)) for i, (p, v) in enumerate(found, 1)]
        return out
    return pa.array((values(s) for s in blocks.to_pylist()), _VALUES)


def _annotation_pairs(body: str) -> Column:
    pairs = lambda group: f"regexp_extract_all(al, {lit(PAIR_RE)}, {group})"
    lines = f"filter(split(an.paragraph, '\\r?\\n'), al -> al rlike {lit(r'^\s*@')})"
    flat = f"flatten(transform({lines}, al -> arrays_zip({pairs(1)}, {pairs(2)})))"
    return F.expr(f"flatten(transform({body}, (an, ai) -> coalesce(transform({flat}, (ap, ak) -> named_struct("
                  "'source', 'annotation', 'source_no', ai + 1, 'item_no', ak + 1, 'path', ap['0'], "
                  f"'value', nullif(ap['1'], ''))), CAST(array() AS {_ENTRY}))))")


def metadata_entries(sections: DataFrame) -> DataFrame:
    """Values of all sections (see section_metadata) and, with a null item_no, their
    invalid blocks, in one pass."""
    language = "CASE WHEN lower(trim(cb.type)) IN ('yaml', 'json', 'json5') THEN lower(trim(cb.type)) END"
    blocks = F.expr(f"transform({own_code_blocks('body')}, cb -> named_struct('language', {language}, 'code', cb.code))")
    keys = ["uniform_resource_transform_id", "ordinal"]
    read = sections.select(*keys, _annotation_pairs("body").alias("_pairs"), F.arrow_udf(_block_values, _ENTRY)(blocks).alias("_values"))
    return read.select(*keys, F.inline(F.concat("_pairs", "_values")))


def valid_values(entries: DataFrame) -> DataFrame:
    return entries.filter("item_no IS NOT NULL")


def invalid_blocks(entries: DataFrame) -> DataFrame:
    """Own yaml, json and json5 blocks that cannot be read as what they say they are."""
    return entries.filter("item_no IS NULL").select(
        "uniform_resource_transform_id", "ordinal", F.col("source_no").alias("block_no"))


def section_metadata(sections: DataFrame) -> DataFrame:
    """One row per value that a section itself carries.

    source `annotation`: pairs on lines of own paragraphs that start with `@`; source_no
    is the paragraph's position in the body. source `block`: scalars of own yaml, json and
    json5 blocks as written, path a JSON Pointer; source_no counts the code blocks. Empty
    and null values are null. Invalid blocks give no rows."""
    return valid_values(metadata_entries(sections))
