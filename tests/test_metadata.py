"""Nested metadata against a YAML library, the json module and fixed cases."""

import json
import os
import re

import pytest

from casebook.functions.structured import block_scalars
from casebook.operators import metadata as meta
from casebook.plans import jobs
from casebook.plans import queries as q
from tests import brute

yaml = pytest.importorskip("yaml")


def pointers(value, path=""):
    pairs = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else None
    if pairs is None:
        return [(path, value)]
    return [row for k, v in pairs for row in pointers(v, f"{path}/{str(k).replace('~', '~0').replace('/', '~1')}")]


@pytest.mark.parametrize("text, want", [
    ("a: 1\nb:\n  - x\n  - {c: 'null', d: }\n", [("/a", "1"), ("/b/0", "x"), ("/b/1/c", "null"), ("/b/1/d", None)]),
    ("a: 1\nb: 2\na: 3", [("/b", "2"), ("/a", "3")]),
    ("k/x~y: ~\nt: |\n  one\n  two\n", [("/k~1x~0y", None), ("/t", "one\ntwo\n")]),
    ("a: &x [1, 2.50]\nb: *x", [("/a/0", "1"), ("/a/1", "2.50"), ("/b/0", "1"), ("/b/1", "2.50")]),
    ("", []), ("word", [("", "word")]), ("a: b: c", None), ("a: &x [*x]", None), ("[a]: 1", None), ("---\na\n---\nb", None),
    ("a: *missing", None), ("\t- x", None)])
def test_yaml(text, want):
    assert block_scalars("yaml", text) == want


def test_aliases_of_aliases_end():
    bomb = "a0: &a0 [x, x]\n" + "".join(f"a{i}: &a{i} [{', '.join([f'*a{i - 1}'] * 9)}]\n" for i in range(1, 12))
    assert block_scalars("yaml", bomb) is None


@pytest.mark.parametrize("text, want", [
    ("{a: 1, 'b': [0x1F, +.5, 2., -Infinity,], // note\n /* more */ $c: null, \"d\": 'it\\'s \\\nx\\x41'}",
     [("/a", "1"), ("/b/0", "0x1F"), ("/b/1", "+.5"), ("/b/2", "2."), ("/b/3", "-Infinity"), ("/$c", None), ("/d", "it's xA")]),
    ("{a: 1, b: 2, a: ''}", [("/b", "2"), ("/a", None)]),
    ("[,]", None), ("{a b}", None), ("word", None), ("{1: 2}", None), ("[1 2]", None), ("01", None), ("", None)])
def test_json5(text, want):
    assert block_scalars("json5", text) == want


VALID = ['{"a": [1, 2.50, -0, 1e5, true, null, ""], "b": {"c": "\\u00e9\\n\\ud83d\\ude42"}}', "[]", "{}", ' "x" ', "0", "[[[1]], []]"]
INVALID = ["", "[1,]", "{a: 1}", "['a']", "[NaN]", "[1] 2", "{\"a\" 1}", "[", "]", "{]", "[}", "01", '"\n"', '{"a":1,}', '"\\x41"', "tru"]


def test_json_equals_the_json_module():
    for text in VALID:
        for language in ("json", "json5"):
            want = pointers(json.loads(text, parse_int=str, parse_float=str))
            assert block_scalars(language, text) == [(p, {True: "true", None: None}.get(v, v or None)) for p, v in want]
    assert [block_scalars("json", text) for text in INVALID] == [None] * len(INVALID)

    deep = block_scalars("json", "[" * 3000 + "1" + "]" * 3000)
    assert deep == [("/0" * 3000, "1")]


def expected(root):
    """Every value of every section, with yaml.compose and plain regular expressions."""
    def flat(node, path=""):
        if isinstance(node, yaml.ScalarNode):
            return [(path, None if node.value == "" or node.tag.endswith(":null") else node.value)]
        if isinstance(node, yaml.SequenceNode):
            return [r for i, n in enumerate(node.value) for r in flat(n, f"{path}/{i}")]
        last = {k.value: i for i, (k, _) in enumerate(node.value)}
        return [r for i, (k, n) in enumerate(node.value) if last[k.value] == i
                for r in flat(n, f"{path}/{k.value.replace('~', '~0').replace('/', '~1')}")]

    rows, invalid = set(), set()
    for t in brute.load(root, "uniform_resource_transform"):
        for s in brute.sections(brute.parse(t["content"]) or []):
            key, block_no = (t["uniform_resource_transform_id"], s["ordinal"]), 0
            for pos, node in enumerate(s["body"], 1):
                if isinstance(node.get("paragraph"), str):
                    item = 0
                    for line in node["paragraph"].split("\n"):
                        words = line.split() if line.lstrip().startswith("@") else []
                        for word, after in zip(words, [*words[1:], None]):
                            if name := re.match(r"@(\w+)", word):
                                item += 1
                                value = after if word == name[0] and after and not after.startswith("@") else None
                                rows.add((*key, "annotation", pos, item, name[1], value))
                if isinstance(code := node.get("code_block"), dict):
                    block_no += 1
                    if (code.get("type") or "").lower() == "yaml":
                        try:
                            found = yaml.compose(code["code"], Loader=yaml.SafeLoader)
                        except yaml.YAMLError:
                            invalid.add((*key, block_no))
                            continue
                        rows |= {(*key, "block", block_no, i, *r) for i, r in enumerate(flat(found) if found else [], 1)}
    return rows, invalid


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_tables_equal_the_library(spark, data_dir, size, tmp_path):
    root = os.path.join(data_dir, size)
    rows, invalid = expected(root)
    got = list(map(tuple, q.section_metadata(spark, root).collect()))
    assert len(got) == len(set(got)) and {r for r in got if r[2] == "annotation"} == {r for r in rows if r[2] == "annotation"}
    assert set(got) == rows and rows
    values, aside = jobs.write_section_metadata(spark, root, str(tmp_path))
    assert set(map(tuple, values.collect())) == rows and set(map(tuple, aside.collect())) == invalid


def test_several_annotations_on_a_line(spark):
    body = [("@id T-1  @severity critical\nnot @this\n  @empty @owner a@b.c @9x: y", None), (None, {"type": "JSON5", "code": "{a:[1]}"}),
            (None, {"type": "bash", "code": "{}"}), (None, {"type": "json", "code": "{a:1}"})]
    rows = spark.createDataFrame([("t", 1, body)], "uniform_resource_transform_id string, ordinal int, "
                                 "body array<struct<paragraph: string, code_block: map<string,string>>>")
    got = [tuple(r)[2:] for r in meta.section_metadata(rows).collect()]
    assert got == [("annotation", 1, 1, "id", "T-1"), ("annotation", 1, 2, "severity", "critical"), ("annotation", 1, 3, "empty", None),
                   ("annotation", 1, 4, "owner", "a@b.c"), ("annotation", 1, 5, "9x", None), ("block", 1, 1, "/a/0", "1")]
    assert [tuple(r) for r in meta.invalid_blocks(meta.metadata_entries(rows)).collect()] == [("t", 1, 3)]
