"""Section trees of parsed documents.

A stored tree is a JSON array of nodes::

    {"section": {"depth": n, "title": t, "body": [node, ...]}}
    {"paragraph": "text"}
    {"list": [{"item": [node, ...]}, ...]}
    {"code_block": {"code": "...", "type": "yaml", "<info>": "HFM"}}

Sections and lists nest to any level, which no fixed schema can hold, so a small
Arrow function walks each tree and returns its sections as one flat array. A
document is the unit of work and stays in its row: no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.functions.structured import read_json

#: Own nodes of a section; a list holds its items of all levels, each before its children.
BODY = ("array<struct<is_section: boolean, paragraph: string, "
        "list: array<struct<level: int, paragraph: string>>, code_block: map<string, string>>>")
#: Sections in document order; `path` gives the node positions from the root down.
SECTIONS = (f"array<struct<ordinal: int, path: array<int>, depth: int, title: string, "
            f"parent_ordinal: int, end_ordinal: int, body: {BODY}>>")

#: Characters of trees whose sections are held at once: as Python objects they take many
#: times the memory of their text, and a batch holds thousands of documents.
TEXT_AT_ONCE = 1 << 20

_NODE = pa.struct([
    ("is_section", pa.bool_()), ("paragraph", pa.string()),
    ("list", pa.list_(pa.struct([("level", pa.int32()), ("paragraph", pa.string())]))),
    ("code_block", pa.map_(pa.string(), pa.string()))])
_SECTIONS = pa.list_(pa.struct([
    ("ordinal", pa.int32()), ("path", pa.list_(pa.int32())), ("depth", pa.int32()), ("title", pa.string()),
    ("parent_ordinal", pa.int32()), ("end_ordinal", pa.int32()), ("body", pa.list_(_NODE))]))


def _text(value: object) -> str | None:
    """A JSON value as text (null, if it nests too deep); half of a surrogate pair
    becomes a question mark."""
    if value is None:
        return None
    try:
        text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    except RecursionError:
        return None
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _part(node: object, key: str, kind: type) -> object:
    """`node[key]` if it has the expected kind, else None."""
    value = node.get(key) if isinstance(node, dict) else None
    return value if isinstance(value, kind) else None


def _items(entries: list) -> list[tuple]:
    out, todo = [], [(1, entry) for entry in reversed(entries)]
    while todo:
        level, entry = todo.pop()
        nodes = _part(entry, "item", list)
        if nodes is None:
            continue
        texts = (n["paragraph"] for n in nodes if isinstance(n, dict) and n.get("paragraph") is not None)
        out.append((level, _text(next(texts, None))))
        inner = [child for node in nodes for child in _part(node, "list", list) or []]
        todo += [(level + 1, child) for child in reversed(inner)]
    return out


def _node(node: object) -> tuple:
    entries, code = _part(node, "list", list), _part(node, "code_block", dict)
    return (_part(node, "section", dict) is not None,
            _text(node.get("paragraph")) if isinstance(node, dict) else None,
            None if entries is None else _items(entries),
            None if code is None else [(_text(k), _text(v)) for k, v in code.items()])


def _field_nodes(body: list) -> list[tuple]:
    """What the fields of a section come from: annotations, and the code of the first code block."""
    texts = (_part(n, "paragraph", str) for n in body)
    notes = [(False, _text(t), None, None) for t in texts if t is not None and t.lstrip().startswith("@")]
    blocks = (b for n in body if (b := _part(n, "code_block", dict)) is not None)
    return notes + [(False, None, None, [("code", _text(b.get("code")))]) for b in islice(blocks, 1)]


def _walk(nodes: list, fields_only: bool) -> list[dict]:
    out, todo = [], [(enumerate(nodes), [], None)]      # open levels: what is left, path, section
    while todo:
        left, path, parent = todo[-1]
        position, node = next(left, (None, None))
        if position is None:
            todo.pop()
            if parent:
                parent["end_ordinal"] = len(out)
            continue
        section = _part(node, "section", dict)
        if section is None:
            continue
        here, body, depth = [*path, position], _part(section, "body", list) or [], section.get("depth")
        row = {"ordinal": len(out) + 1, "path": None if fields_only else here, "title": _text(section.get("title")),
               "parent_ordinal": parent and parent["ordinal"],
               "depth": depth if type(depth) is int and abs(depth) < 2 ** 31 else None,
               "body": _field_nodes(body) if fields_only else [_node(n) for n in body]}
        out.append(row)
        todo.append((enumerate(body), here, row))
    return out


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _tree(text: str) -> object:
    try:
        return json.loads(text, parse_constant=_no_number)
    except RecursionError:
        return read_json(text, word=json.loads)


def sections_of(text: str | None, fields_only: bool = False) -> list[dict]:
    """Sections of one tree; a node of an unknown form costs only itself, and
    text that is null or no JSON has no sections. With `fields_only`, sections have no
    path, and bodies hold only annotations and the code of the first code block."""
    try:
        tree = _tree(text or "[]")
    except ValueError:
        return []
    return _walk(tree if isinstance(tree, list) else [tree], fields_only)


def _flattened(batches: Iterator[pa.Array], fields_only: bool) -> Iterator[pa.Array]:
    for texts in batches:
        trees, size = [], 0
        for text in texts:
            text = text.as_py()
            trees.append(sections_of(text, fields_only))
            size += len(text or "")
            if size >= TEXT_AT_ONCE:
                yield pa.array(trees, _SECTIONS)
                trees, size = [], 0
        if trees:
            yield pa.array(trees, _SECTIONS)


def _flatten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _flattened(batches, fields_only=False)


def _flatten_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _flattened(batches, fields_only=True)


def flat_sections(text: Column, fields_only: bool = False) -> Column:
    """Sections of each tree (see SECTIONS). With `fields_only`, they hold only what their
    item ids and fields come from (see sections_of), which is little beside the text."""
    return F.arrow_udf(_flatten_fields if fields_only else _flatten, SECTIONS)(text)


def cleaned_json(content: Column) -> Column:
    """Unwrap stored parser output: drop the wrapping character at each end and
    turn every `\\x22` escape back into a double quote. Line breaks stay (they
    lie between JSON tokens); JSON escapes such as `\\n` inside strings stay."""
    n = F.length(content)
    inner = F.when(n >= 2, F.substring(content, F.lit(2), n - 2)).otherwise(F.lit(""))
    return F.replace(inner, F.lit("\\x22"), F.lit('"'))


#: Standard JSON only, of any size and depth.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNestingDepth": str(2 ** 31 - 1),
               "maxStringLen": str(2 ** 31 - 1), "maxNumLen": str(2 ** 31 - 1)}


def is_valid_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value: it can stand both as a list's
    element and as a field's value, which two values or a stray bracket cannot."""
    def reads(before: str, after: str) -> Column:
        whole = F.concat(F.lit(before), text, F.lit(after))
        return F.from_json(whole, "_none int, _bad string", STRICT_JSON | {"columnNameOfCorruptRecord": "_bad"})["_bad"].isNull()
    return text.isNotNull() & reads('{"v":[', "]}") & reads('{"v":', "}")
