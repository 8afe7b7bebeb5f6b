"""SQL text for the large higher-order expressions (block fields, list items,
annotations).

These expressions nest `transform`/`filter` lambdas several levels deep. Built
through the Python Column API they cost thousands of calls into the JVM per
query; as SQL text they are one `F.expr` call each and give the same plan.
Every builder takes the SQL text of its argument and returns SQL text.
"""

from __future__ import annotations

from casebook.functions.fields import GLUE_RE, VALUE_SPLIT_RE


def let(value: str, var: str, body: str) -> str:
    """Evaluate `value` once, bind it to `var` and evaluate `body` (a one-element
    transform is the binding; without it SQL text repeats the computation)."""
    return f"get(transform(array({value}), {var} -> {body}), 0)"


def lit(s: str) -> str:
    """A Spark SQL string literal holding exactly `s`."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


TRIM_WS = lit(r"^\s+|\s+$")
TRIM_BLANKS = lit(r"^[ \t]+|[ \t]+$")


def norm_key(k: str) -> str:
    """Key normalisation: trimmed, lower-cased, `_` and spaces -> `-`."""
    return f"regexp_replace(lower(regexp_replace({k}, {TRIM_WS}, '')), '[_ ]', '-')"


def clean_value(v: str) -> str:
    return f"nullif(regexp_replace({v}, {TRIM_BLANKS}, ''), '')"


def block_fields(code: str) -> str:
    """array<struct<line_no, key, value>> of one metadata block.

    Code is split into lines at LF (CR dropped). A line with a colon gives
    key = normalised text before the first colon and value = the rest trimmed of
    blanks (empty -> NULL). A value ends at white space followed by a known key
    and a colon; the remainder counts as the next line. line_no counts the
    resulting lines from 1; lines without a colon count but give no field."""
    split_re = lit(VALUE_SPLIT_RE)
    lines = f"split(replace({code}, '\\r', ''), '\\n', -1)"
    parted = (f"transform({lines}, bl -> named_struct('l', bl, 'c', instr(bl, ':'), "
              f"'p', split(substr(bl, instr(bl, ':') + 1), {split_re}, -1)))")
    one = (f"CASE WHEN bx.c > 0 THEN concat("
           f"array(named_struct('key', {norm_key('substring_index(bx.l, ' + lit(':') + ', 1)')}, "
           f"'value', {clean_value('element_at(bx.p, 1)')})), "
           f"transform(slice(bx.p, 2, greatest(size(bx.p) - 1, 0)), bp -> named_struct("
           f"'key', {norm_key('substring_index(bp, ' + lit(':') + ', 1)')}, "
           f"'value', {clean_value('substr(bp, instr(bp, ' + lit(':') + ') + 1)')}))) "
           f"ELSE array(named_struct('key', CAST(NULL AS STRING), 'value', CAST(NULL AS STRING))) END")
    flat = f"flatten(transform({parted}, bx -> {one}))"
    numbered = f"transform({flat}, (bf, bi) -> named_struct('line_no', bi + 1, 'key', bf.key, 'value', bf.value))"
    return f"filter({numbered}, bf -> bf.key IS NOT NULL)"


def field(fields: str, key: str) -> str:
    return f"get(filter({fields}, ff -> ff.key = {lit(key)}), 0).value"


def delimit_glued(code: str) -> str:
    return f"regexp_replace({code}, {lit(GLUE_RE)}, '\\n')"


# -- own body content -----------------------------------------------------------
#: `@key value` annotation at the start of a paragraph.
ANNOTATION_RE = r"^\s*@([\p{L}\p{N}_]+)(?:\s+(\S+))?"
#: A paragraph that is only a bold label, such as `**Steps**`.
LABEL_RE = r"^\*\*((?:(?!\*\*).)+)\*\*$"
#: A checkbox at the start of a list item's paragraph.
CHECKBOX_RE = r"^\s*\[([ xX])\]"


def annotations(body: str) -> str:
    a = lit(ANNOTATION_RE)
    marked = (f"transform({body}, (an, ai) -> named_struct('pos', ai + 1, "
              f"'key', regexp_extract(an.paragraph, {a}, 1), "
              f"'value', nullif(regexp_extract(an.paragraph, {a}, 2), '')))")
    return f"filter({marked}, ax -> coalesce(ax.key, '') != '')"


def item_id(body: str) -> str:
    return f"get(filter({annotations(body)}, ax -> ax.key = 'id'), 0).value"


def own_code_blocks(body: str) -> str:
    return f"transform(filter({body}, cn -> cn.code_block IS NOT NULL), cn -> cn.code_block)"


def first_code(body: str) -> str:
    return f"get({own_code_blocks(body)}, 0).code"


EMPTY_FIELDS = "CAST(array() AS array<struct<line_no:int,key:string,value:string>>)"


def first_fields(body: str) -> str:
    return f"coalesce({block_fields(first_code(body))}, {EMPTY_FIELDS})"


def list_item_rows(items: str) -> str:
    """Items of one list at every nesting level in preorder:
    array<struct<pos, level, checked, text>>."""
    box = lit(CHECKBOX_RE)
    return (f"transform({items}, (lx, lpos) -> named_struct('pos', lpos + 1, 'level', lx.level, "
            f"'checked', CASE WHEN regexp_extract(lx.paragraph, {box}, 1) = '' THEN CAST(NULL AS BOOLEAN) "
            f"ELSE lower(regexp_extract(lx.paragraph, {box}, 1)) = 'x' END, "
            f"'text', regexp_replace(regexp_replace(lx.paragraph, {box}, ''), {TRIM_WS}, '')))")


def own_lists(body: str) -> str:
    """Lists directly in a body with list_no and the nearest preceding label
    paragraph: array<struct<list_no, label, list>>."""
    lab = lit(LABEL_RE)
    indexed = (f"transform({body}, (on, oi) -> named_struct('i', oi, 'list', on.list, "
               f"'label', nullif(regexp_extract(on.paragraph, {lab}, 1), '')))")
    return let(indexed, "oix",
               "transform(filter(oix, ox -> ox.list IS NOT NULL), (ox, ok) -> named_struct("
               "'list_no', ok + 1, "
               "'label', try_element_at(transform(filter(oix, oy -> oy.i < ox.i AND oy.label IS NOT NULL), "
               "oy -> oy.label), -1), 'list', ox.list))")
