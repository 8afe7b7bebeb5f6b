"""Structured text that authors write in code blocks: JSON, JSON5 and YAML.

Readers keep scalars as they are written and of a repeated key the last value. They
work with a stack of open containers, so text may nest to any depth.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v", "0": "\0"}

#: One token with the blanks before it; `word` is a number or a name such as true.
_JSON = re.compile(r"""[ \t\n\r]*(?:(?P<mark>[][{},:])|(?P<end>\Z)
    |(?P<text>"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*")
    |(?P<word>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))""", re.X)
_JSON5 = re.compile(r"""(?:[\s\uFEFF]|//[^\n\r\u2028\u2029]*|/\*[\s\S]*?\*/)*(?:(?P<mark>[][{},:])|(?P<end>\Z)
    |(?P<text>"(?:[^"\\\n\r]|\\(?:\r\n|[^1-9]))*"|'(?:[^'\\\n\r]|\\(?:\r\n|[^1-9]))*')
    |(?P<word>[+-]?(?:0[xX][0-9a-fA-F]+|(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity|NaN)(?![\w$.])
        |(?:[^\W\d]|\$|\\u[0-9a-fA-F]{4})(?:[\w$\u200C\u200D]|\\u[0-9a-fA-F]{4})*))""", re.X)
_VALUE5 = re.compile(r"true|false|null|[+-]?(?:Infinity|NaN|\.?[0-9].*)")
_ESCAPE = re.compile(r"\\(?:u([0-9a-fA-F]{4})|x([0-9a-fA-F]{2})|(\r\n|[\s\S]))")


def _unescaped(text: str) -> str:
    def char(m: re.Match) -> str:
        if code := m[1] or m[2]:
            return chr(int(code, 16))
        if m[3] in "ux":
            raise ValueError("incomplete escape")
        return "" if m[3] in ("\r\n", "\n", "\r", "\u2028", "\u2029") else _ESCAPES.get(m[3], m[3])
    if "\\" not in text:
        return text
    plain = _ESCAPE.sub(char, text)     # two halves of a surrogate pair become one character
    return plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


class _Tree:
    """Containers under construction. A value goes into the innermost open one."""

    def __init__(self) -> None:
        self.root: list = []
        self.open: list = [self.root]
        self.keys: list[str] = []

    def put(self, value: object) -> None:
        inner = self.open[-1]
        if isinstance(inner, dict):
            key = self.keys.pop()
            inner.pop(key, None)
            inner[key] = value
        else:
            inner.append(value)

    def start(self, container: dict | list) -> None:
        self.put(container)
        self.open.append(container)


def _as_written(word: str) -> str | None:
    return None if word == "null" else word


def read_json(text: str, relaxed: bool = False, word: Callable[[str], object] = _as_written) -> object:
    """The value of a JSON text (of a JSON5 text, if `relaxed`) with dicts, lists and
    strings; `word` gives the value of numbers, true, false and null. Raises ValueError."""
    token, tree, want, at = _JSON5 if relaxed else _JSON, _Tree(), "value", 0
    while found := token.match(text, at):
        at, kind, mark = found.end(), found.lastgroup, found[found.lastgroup]
        inner = tree.open[-1]
        if want == "more":          # a value is complete
            if len(tree.open) == 1:
                if kind == "end":
                    return tree.root[0]
                break
            if mark == ",":
                want = ("key" if isinstance(inner, dict) else "value") + " or end" * relaxed
                continue
            want = "end"
        if mark == ("}" if isinstance(inner, dict) else "]") and kind == "mark" and want.endswith("end") and len(tree.open) > 1:
            tree.open.pop()
            want = "more"
        elif want == "colon" and mark == ":":
            want = "value"
        elif want.startswith("key") and (kind == "text" or relaxed and kind == "word" and not mark[0] in "+-.0123456789"):
            tree.keys.append(_unescaped(mark[1:-1] if kind == "text" else mark))
            want = "colon"
        elif want.startswith("value") and kind == "mark" and mark in "[{":
            tree.start({} if mark == "{" else [])
            want = "key or end" if mark == "{" else "value or end"
        elif want.startswith("value") and kind == "text":
            tree.put(_unescaped(mark[1:-1]))
            want = "more"
        elif want.startswith("value") and kind == "word" and (not relaxed or _VALUE5.fullmatch(mark)):
            tree.put(word(mark))
            want = "more"
        else:
            break
    raise ValueError(f"unexpected text at {at}")


def read_yaml(text: str) -> object:
    """The value of a YAML text with one document, as read_json gives it. An alias
    stands for what it names; `<<` is a key like others. Raises ValueError."""
    import yaml

    tree, named, keyed = _Tree(), {}, [False]       # keyed: whether the next node of a mapping is a value
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    try:
        for event in yaml.parse(text, Loader=loader):
            inner = tree.open[-1]
            if isinstance(event, yaml.DocumentStartEvent) and tree.root:
                raise ValueError("more than one document")
            if isinstance(event, yaml.CollectionEndEvent):
                tree.open.pop()
                keyed.pop()
                continue
            if not isinstance(event, yaml.NodeEvent):
                continue
            if isinstance(event, yaml.AliasEvent):
                value = named.get(event.anchor)
                if event.anchor not in named or any(value is c for c in tree.open):
                    raise ValueError("an alias without a complete node")
            elif isinstance(event, yaml.ScalarEvent):
                plain = not event.style and event.implicit[0]
                value = None if plain and event.value in ("", "~", "null", "Null", "NULL") else event.value
            else:
                value = {} if isinstance(event, yaml.MappingStartEvent) else []
            if event.anchor and not isinstance(event, yaml.AliasEvent):
                named[event.anchor] = value
            if isinstance(inner, dict) and not keyed[-1]:
                if isinstance(value, (dict, list)):
                    raise ValueError("a key that is no scalar")
                tree.keys.append(event.value if isinstance(event, yaml.ScalarEvent) else value or "")
                keyed[-1] = True
                continue
            keyed[-1] = False
            if isinstance(event, yaml.CollectionStartEvent):
                tree.start(value)
                keyed.append(False)
            else:
                tree.put(value)
    except yaml.YAMLError as e:
        raise ValueError(str(e)) from e
    return tree.root[0] if tree.root else {}


def scalars(value: object, most: int) -> Iterator[tuple[str, object]]:
    """JSON Pointer and value of every scalar, in order. Raises ValueError after `most`
    nodes: aliases of aliases can stand for more than any memory holds."""
    todo = [("", value)]
    while todo:
        path, node = todo.pop()
        most -= 1
        if most < 0:
            raise ValueError("too many nodes")
        if isinstance(node, dict):
            todo += [(f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v) for k, v in reversed(node.items())]
        elif isinstance(node, list):
            todo += [(f"{path}/{i}", node[i]) for i in range(len(node) - 1, -1, -1)]
        else:
            yield path, node


def block_scalars(language: str, text: str) -> list[tuple[str, str | None]] | None:
    """Scalars of a code block in `language` (yaml, json or json5) with their JSON
    Pointers, empty ones as None; None if the text is not valid."""
    try:
        value = read_yaml(text) if language == "yaml" else read_json(text, relaxed=language == "json5")
        return [(path, found or None) for path, found in scalars(value, 1000 * (len(text) + 1))]
    except ValueError:
        return None
