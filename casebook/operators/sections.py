"""Section rows, roles and own-body content of parsed documents.

A document is flattened into one row per section in document order. The role
of a section comes from its own version's front matter (`doc-classify`: heading
depth -> role), applied at query time, so the same documents can be re-read
under another map. Roles, the document's project name and the section's own
`@id` are computed inside the document row, before the explode, so the whole
step is narrow: no join and no shuffle per section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions import sqlexpr as X
from casebook.functions.tree import flat_sections

ROLE_ENTRY = T.StructType([T.StructField("role", T.StringType()),
                           T.StructField("depth", T.IntegerType())])
#: Elements stay JSON text, so that an odd one costs only itself.
_FRONTMATTER = T.StructType([T.StructField("doc-classify", T.ArrayType(T.StringType()))])
_CLASSIFY = "`select` string, role string"


def pin(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add `expr` as column `name`, evaluated once per row.

    Projections are normally merged, which would copy an expensive expression
    into every place that refers to it (and into every element a lambda visits).
    A one-element explode is a boundary the optimizer keeps."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def role_entries(frontmatter: Column) -> Column:
    """Distinct (role, depth) pairs of a version's `doc-classify` front matter."""
    texts = F.filter(F.from_json(frontmatter, _FRONTMATTER)["doc-classify"],
                     lambda e: e.rlike(r'^\{.*"role"\s*:\s*"'))
    pairs = F.transform(F.transform(texts, lambda e: F.from_json(e, _CLASSIFY)), lambda e: F.struct(
        e["role"].alias("role"),
        F.nullif(F.regexp_extract(e["select"], r'depth="(\d+)"', 1), F.lit(""))
        .try_cast("int").alias("depth")))
    return F.coalesce(
        F.array_distinct(F.filter(pairs, lambda p: p["role"].isNotNull() & p["depth"].isNotNull())),
        F.array().cast(T.ArrayType(ROLE_ENTRY)))


def role_map(resource: DataFrame) -> DataFrame:
    """(uniform_resource_id, role, depth) rows of every version's front matter."""
    return (resource.select("uniform_resource_id",
                            F.explode(role_entries(F.col("frontmatter"))).alias("e"))
            .select("uniform_resource_id", F.col("e.role").alias("role"),
                    F.col("e.depth").alias("depth")))


def _annotations(body: str = "body") -> Column:
    """array<struct<pos, key, value>> of `@key value` paragraphs directly in a body."""
    return F.expr(X.annotations(body))


def item_id(body: str = "body") -> Column:
    """Value of the first own `@id` annotation (NULL if none)."""
    return F.expr(X.item_id(body))


def own_code_blocks(body: str = "body") -> Column:
    return F.expr(X.own_code_blocks(body))


def first_code(body: str = "body") -> Column:
    """Code of the section's first own code block (NULL if none)."""
    return F.expr(X.first_code(body))


def first_fields(body: str = "body") -> Column:
    """block_fields of the first own code block (empty when there is none)."""
    return F.expr(X.first_fields(body))


def read_sections(df: DataFrame, json_col: str = "cleaned_json", fields_only: bool = False) -> DataFrame:
    """`df` with the sections of each document (`_secs`) in place of its JSON text (see
    flat_sections for `fields_only`)."""
    # The explode keeps the walk of the tree to once per document.
    return df.select(*[c for c in df.columns if c != json_col],
                     F.explode(F.array(flat_sections(F.col(json_col), fields_only))).alias("_secs"))


def explode_sections(df: DataFrame, json_col: str = "cleaned_json",
                     roles: Column | None = None) -> DataFrame:
    """One row per section of each document row of `df`, in document order. Documents
    are JSON text, or sections already read (see read_sections).

    Adds ordinal (1-based rank of path), path, depth, title, parent_ordinal,
    end_ordinal (the last section beneath it, or its own), own_paragraphs, body
    (own nodes) and item_id. With `roles` (an array<struct<role, depth>> column
    per document), also role (one row per matching role, NULL when none) and
    project_name (trimmed title of the lowest-depth, then first, project section)."""
    d = df if "_secs" in df.columns else read_sections(df, json_col)
    keep = [F.col(c) for c in d.columns if c != "_secs"]
    own = [F.expr("size(filter(body, pn -> pn.paragraph IS NOT NULL))").alias("own_paragraphs"),
           item_id("body").alias("item_id")]
    if roles is None:
        return d.select(*keep, F.inline("_secs")).select("*", *own)
    d = d.select(*keep, "_secs", F.explode(F.array(roles)).alias("_roles"))
    project = F.expr(
        "trim(array_min(transform(filter(_secs, ps -> exists(_roles, pr -> pr.depth = ps.depth "
        "AND pr.role = 'project')), ps -> named_struct('d', ps.depth, 'o', ps.ordinal, 't', ps.title))).t)")
    # Named before the sections are listed: beside the generator it would run for every section.
    named = d.select(*keep, project.alias("project_name"), "_roles", "_secs")
    rows = named.select(*keep, "project_name", "_roles", F.inline("_secs"))
    role = F.explode_outer(F.expr("transform(filter(_roles, rr -> rr.depth = depth), rr -> rr.role)"))
    return rows.select(*[c for c in rows.columns if c != "_roles"], *own, role.alias("role"))


def slim_sections(classified: DataFrame) -> DataFrame:
    """Sections with the fields of their first own block (`_f`) and their own code
    blocks (`_codes`) in place of the body: what most reports read."""
    return classified.select(*[c for c in classified.columns if c != "body"], first_fields("body").alias("_f"),
                             own_code_blocks("body").alias("_codes"))


def tree_sections(clean: DataFrame) -> DataFrame:
    """Sections of every transform whose cleaned JSON is valid (see clean_content)."""
    rows = explode_sections(clean.filter("is_valid").select(
        "uniform_resource_transform_id", "uniform_resource_id", "cleaned_json"))
    return rows.select("uniform_resource_transform_id", "uniform_resource_id", "ordinal", "path",
                       "depth", "title", "parent_ordinal", "own_paragraphs")


def annotations(sections: DataFrame) -> DataFrame:
    a = sections.select("uniform_resource_transform_id", "ordinal",
                        F.explode(_annotations("body")).alias("a"))
    return a.select("uniform_resource_transform_id", "ordinal", F.col("a.pos").alias("pos"),
                    F.col("a.key").alias("key"), F.col("a.value").alias("value"))


def code_blocks(sections: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Own code blocks of each section: block_no, lang (type), info (last value
    other than code and type) and code as stored."""
    keys = keys or ["uniform_resource_transform_id", "ordinal"]
    b = sections.select(*keys, F.posexplode(own_code_blocks("body")).alias("i", "cb"))
    info = F.try_element_at(F.filter(F.map_entries("cb"), lambda e: ~e["key"].isin("code", "type")),
                            F.lit(-1))["value"]
    return b.select(*keys, (F.col("i") + 1).cast("int").alias("block_no"),
                    F.col("cb")["type"].alias("lang"), info.alias("info"),
                    F.col("cb")["code"].alias("code"))


def section_paragraphs(sections: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["uniform_resource_id", "ordinal"]
    p = sections.select(*keys, F.posexplode(F.transform(
        F.filter("body", lambda n: n["paragraph"].isNotNull()), lambda n: n["paragraph"]))
        .alias("i", "text"))
    return p.select(*keys, (F.col("i") + 1).cast("int").alias("para_no"), "text")


def list_item_rows(items: str) -> Column:
    """Items of one list (SQL text of its column) at every nesting level in
    preorder: array<struct<pos, level, checked, text>>."""
    return F.expr(X.list_item_rows(items))


def own_lists(body: str = "body") -> Column:
    """Lists directly in a body with list_no and the nearest preceding label
    paragraph (`**X**` -> X): array<struct<list_no, label, list>>."""
    return F.expr(X.own_lists(body))


def list_items(sections: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["uniform_resource_transform_id", "ordinal"]
    ls = sections.select(*keys, F.explode(own_lists("body")).alias("l"))
    it = ls.select(*keys, F.col("l.list_no").alias("list_no"), F.col("l.label").alias("label"),
                   F.explode(list_item_rows("l.list")).alias("it"))
    return it.select(*keys, "list_no", F.col("it.pos").alias("pos"), "label",
                     F.col("it.level").alias("level"), F.col("it.checked").alias("checked"),
                     F.col("it.text").alias("text"))


#: The same result in plain SQL (DuckDB, tables as views): role_map.
ROLE_MAP_SQL = r"""
WITH f AS (
  SELECT uniform_resource_id,
         CASE WHEN json_valid(frontmatter) AND json_type(frontmatter) = 'OBJECT'
                   AND json_type(frontmatter, '$."doc-classify"') = 'ARRAY'
              THEN CAST(json_extract(frontmatter, '$."doc-classify"') AS JSON[]) END AS arr
  FROM uniform_resource),
e AS (SELECT uniform_resource_id, unnest(arr) AS x FROM f WHERE arr IS NOT NULL)
SELECT DISTINCT uniform_resource_id, x ->> 'role' AS role,
       CAST(regexp_extract(x ->> 'select', 'depth="(\d+)"', 1) AS INTEGER) AS depth
FROM e
WHERE json_type(x) = 'OBJECT' AND json_type(x, '$.role') = 'VARCHAR'
  AND regexp_matches(coalesce(x ->> 'select', ''), 'depth="\d+"')
"""
