"""Typed records of classified sections: evidence, cases, suites, plans, projects.

All fields come from one extractor (`block_fields`) over the section's first own
code block, so every block kind tolerates key spelling, order and glued lines,
and a missing key is NULL. Everything here is per section row (narrow), except
the membership and per-document counts, which group by document only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions import sqlexpr as X
from casebook.functions.fields import lower_trim, strict_date
from casebook.operators.sections import first_code, first_fields, own_code_blocks


def field(fields: str, key: str) -> Column:
    """Value of the first row with key `key` in the fields column `fields`."""
    return F.expr(X.field(fields, key))


def has_field(fields: str, key: str) -> Column:
    return F.expr(f"exists({fields}, ff -> ff.key = {X.lit(key)})")


def _with_fields(sections: DataFrame) -> DataFrame:
    """Sections with `_f`, the fields of their first own code block (kept when
    the rows already carry them)."""
    return sections if "_f" in sections.columns else sections.withColumn("_f", first_fields("body"))


def evidence_columns(f: str = "_f") -> list[Column]:
    status = F.when(has_field(f, "status"), F.coalesce(lower_trim(field(f, "status")), F.lit("")))
    return [
        field(f, "cycle").alias("cycle"),
        strict_date(field(f, "cycle-date")).alias("cycle_date"),
        field(f, "severity").alias("severity"),
        field(f, "assignee").alias("assignee"),
        status.alias("status"),
        field(f, "issue-id").alias("issue_id"),
    ]


def evidence_records(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per evidence section (plus `extra` section columns)."""
    e = _with_fields(classified.filter(F.col("role") == "evidence"))
    return e.select("uniform_resource_id", *extra, "uri", "file_basename", "ordinal", "ingested_at",
                    "project_name", F.col("item_id").alias("test_case_id"),
                    *evidence_columns("_f"))


def case_columns(f: str = "_f") -> list[Column]:
    return [
        field(f, "requirementid").alias("requirement_id"),
        field(f, "priority").alias("priority"),
        field(f, "scenario-type").alias("scenario_type"),
        field(f, "execution-type").alias("execution_type"),
        field(f, "tags").alias("tags"),
    ]


def case_records(classified: DataFrame) -> DataFrame:
    c = _with_fields(classified.filter(F.col("role") == "case"))
    return c.select("uniform_resource_id", "uri", "ordinal", "project_name",
                    F.col("item_id").alias("test_case_id"),
                    F.trim("title").alias("test_case_title"), *case_columns("_f"))


def _group_records(classified: DataFrame, role: str, kind: str) -> DataFrame:
    s = _with_fields(classified.filter(F.col("role") == role))
    f = "_f"
    return s.select("uniform_resource_id", "ordinal", "depth", "project_name",
                    F.col("item_id").alias(f"{kind}_id"), F.trim("title").alias("title"),
                    field(f, "requirementid").alias("requirement_id"),
                    field(f, "priority").alias("priority"),
                    field(f, "scenario-type").alias("scenario_type"),
                    field(f, f"{kind}-name").alias(f"{kind}_name"),
                    strict_date(field(f, f"{kind}-date")).alias(f"{kind}_date"),
                    field(f, "created-by").alias("created_by"))


def suite_records(classified: DataFrame) -> DataFrame:
    """Suites at whatever depth the document's map puts them."""
    return _group_records(classified, "suite", "suite")


def plan_records(classified: DataFrame) -> DataFrame:
    return _group_records(classified, "plan", "plan")


def project_sections(classified: DataFrame) -> DataFrame:
    p = _with_fields(classified.filter(F.col("role") == "project"))
    return p.select("uniform_resource_id", "uri", "ordinal", "depth",
                    F.trim("title").alias("project_name"), "item_id",
                    field("_f", "tenantid").alias("tenant_id"))


def case_overview(classified: DataFrame) -> DataFrame:
    c = classified.filter(F.col("role") == "case")
    return c.select("uniform_resource_id", "file_basename", "ordinal", "depth", "item_id",
                    F.trim("title").alias("title"), first_code("body").alias("code"),
                    F.size(own_code_blocks("body")).alias("n_code_blocks"),
                    F.col("own_paragraphs").alias("n_paragraphs"))


def _after_label_paragraph(body: str, label: str) -> str:
    ix = f"transform({body}, (kn, ki) -> named_struct('i', ki, 'p', kn.paragraph))"
    return X.let(ix, "kix", X.let(f"get(filter(kix, ka -> ka.p = {X.lit(label)}), 0).i", "kat",
                                  "get(filter(kix, kx -> kx.i > kat AND kx.p IS NOT NULL), 0).p"))


def _after_label_list(body: str, label: str) -> str:
    ix = f"transform({body}, (kn, ki) -> named_struct('i', ki, 'p', kn.paragraph, 'l', kn.list))"
    top = f"filter({X.list_item_rows('kl')}, kt -> kt.level = 1)"
    pick = X.let("get(filter(kix, kx -> kx.i > kat AND kx.l IS NOT NULL), 0).l", "kl",
                 f"CASE WHEN kat IS NOT NULL AND kl IS NOT NULL THEN transform({top}, kt -> kt.text) END")
    return X.let(ix, "kix", X.let(f"get(filter(kix, ka -> ka.p = {X.lit(label)}), 0).i", "kat", pick))


def case_master_columns(body: str = "body") -> list[Column]:
    return [
        F.expr(_after_label_paragraph(body, "**Description**")).alias("description"),
        F.expr(_after_label_list(body, "**Preconditions**")).alias("preconditions"),
        F.expr(_after_label_list(body, "**Steps**")).alias("steps"),
        F.expr(_after_label_list(body, "**Expected Results**")).alias("expected_results"),
    ]


def case_master(classified: DataFrame) -> DataFrame:
    """Description, preconditions, steps and expected results of every case,
    found by their bold labels rather than by body position."""
    c = classified.filter(F.col("role") == "case")
    return c.select("uniform_resource_id", "ordinal", F.col("item_id").alias("test_case_id"),
                    *case_master_columns("body"))


def numbered_lines(items: Column) -> Column:
    return F.array_join(F.transform(items, lambda x, i: F.concat((i + 1).cast("string"),
                                                                 F.lit(". "), x)), "\n")


def case_details(classified: DataFrame, case_id: str | None = None,
                 execution_type: str | None = None) -> DataFrame:
    c = _with_fields(classified.filter(F.col("role") == "case"))
    if case_id is not None:
        c = c.filter(F.col("item_id") == case_id)
    c = c.select("uniform_resource_id", "ordinal", F.col("item_id").alias("test_case_id"),
                 field("_f", "execution-type").alias("execution_type"),
                 *case_master_columns("body"))
    if execution_type is not None:
        c = c.filter(F.lower("execution_type") == execution_type.lower())
    return c.select("uniform_resource_id", "ordinal", "test_case_id", "execution_type", "description",
                    numbered_lines(F.col("preconditions")).alias("preconditions_text"),
                    numbered_lines(F.col("steps")).alias("steps_text"),
                    numbered_lines(F.col("expected_results")).alias("expected_text"))


def _paragraphs_after_first_block(body: str) -> str:
    ix = f"transform({body}, (gn, gi) -> named_struct('i', gi, 'p', gn.paragraph, 'c', gn.code_block IS NOT NULL))"
    after = X.let("get(filter(gl, ga -> ga.c), 0).i", "gat", "CASE WHEN gat IS NOT NULL THEN "
                  "transform(filter(gl, gx -> gx.i > gat AND gx.p IS NOT NULL), gx -> gx.p) END")
    return X.let(ix, "gl", after)


def paragraphs_after_first_block(body: str = "body") -> Column:
    """Own paragraphs positioned after the first own code block (NULL without one)."""
    return F.expr(_paragraphs_after_first_block(body))


def plan_body_paragraphs(body: str = "body") -> Column:
    """Paragraphs after the first own code block, up to the first starting with @id."""
    ix = f"transform({_paragraphs_after_first_block(body)}, (hp, hi) -> named_struct('i', hi, 'p', hp))"
    before = X.let("get(filter(hl, ha -> startswith(ha.p, '@id')), 0).i", "hat",
                   "transform(filter(hl, hx -> hat IS NULL OR hx.i < hat), hx -> hx.p)")
    return F.expr(X.let(ix, "hl", before))


def requirement_block(body: str = "body") -> Column:
    """struct<i, f> of the first own code block whose fields say role: requirement."""
    ix = (f"transform({body}, (qn, qi) -> named_struct('i', qi, 'f', "
          f"{X.block_fields('qn.code_block.code')}))")
    return F.expr(f"get(filter({ix}, qx -> exists(coalesce(qx.f, {X.EMPTY_FIELDS}), "
                  f"qf -> qf.key = 'role' AND lower(qf.value) = 'requirement')), 0)")


def requirement_paragraph_list(body: str = "body", block: str = "_blk") -> Column:
    ix = f"transform({body}, (rn, ri) -> named_struct('i', ri, 'p', rn.paragraph))"
    return F.expr(f"transform(filter({ix}, rx -> rx.i > {block}.i AND rx.p IS NOT NULL), rx -> rx.p)")


def _joined(paras: Column) -> Column:
    return F.when(F.size(paras) > 0, F.array_join(paras, "\n"))


def plan_requirements(classified: DataFrame) -> DataFrame:
    p = classified.filter(F.col("role") == "plan").withColumn("_blk", requirement_block("body"))
    p = p.filter(F.col("_blk").isNotNull())
    return p.select("uniform_resource_id", "ordinal", F.col("item_id").alias("plan_id"),
                    F.trim("title").alias("plan_name"),
                    field("_blk.f", "requirementid").alias("requirement_id"),
                    _joined(requirement_paragraph_list("body")).alias("body"))


def suite_bodies(classified: DataFrame) -> DataFrame:
    s = classified.filter(F.col("role") == "suite")
    return s.select("uniform_resource_id", "ordinal", F.col("item_id").alias("suite_id"),
                    _joined(paragraphs_after_first_block("body")).alias("body"))


def plan_bodies(classified: DataFrame) -> DataFrame:
    s = classified.filter(F.col("role") == "plan")
    return s.select("uniform_resource_id", "ordinal", F.col("item_id").alias("plan_id"),
                    _joined(plan_body_paragraphs("body")).alias("body"))


def _numbered(df: DataFrame, keys: list[str], paras: Column) -> DataFrame:
    x = df.select(*keys, F.posexplode(paras).alias("i", "text"))
    return x.select(*keys, (F.col("i") + 1).cast("int").alias("para_no"), "text")


def _markers(classified: DataFrame, version_key: str) -> DataFrame:
    return classified.filter(F.col("role").isin("case", "suite", "plan")).select(
        version_key, "ordinal", "role", "item_id", "title")


def suite_case_membership(classified: DataFrame, version_key: str = "uniform_resource_id") -> DataFrame:
    """Each case and the suite with the greatest ordinal below it in the same
    version (the last suite runs to the end of the document)."""
    m = _markers(classified, version_key)
    w = Window.partitionBy(version_key).orderBy("ordinal").rangeBetween(Window.unboundedPreceding, -1)
    suite = F.when(F.col("role") == "suite", F.struct(F.col("ordinal").alias("o"),
                                                       F.col("item_id").alias("i"),
                                                       F.col("title").alias("t")))
    m = m.withColumn("_s", F.max(suite).over(w))
    return m.filter(F.col("role") == "case").select(
        version_key, F.col("ordinal").alias("case_ordinal"), F.col("item_id").alias("test_case_id"),
        F.col("_s.o").alias("suite_ordinal"), F.col("_s.i").alias("suite_id"),
        F.col("_s.t").alias("suite_title"))


def plan_case_membership(classified: DataFrame, version_key: str = "uniform_resource_id") -> DataFrame:
    """Cases after a plan and before the next suite belong to that plan."""
    m = _markers(classified, version_key)
    w = Window.partitionBy(version_key).orderBy("ordinal").rangeBetween(Window.unboundedPreceding, -1)
    plan = F.when(F.col("role") == "plan", F.struct(F.col("ordinal").alias("o"), F.col("item_id").alias("i")))
    m = (m.withColumn("_p", F.max(plan).over(w))
         .withColumn("_s", F.max(F.when(F.col("role") == "suite", F.col("ordinal"))).over(w)))
    m = m.filter((F.col("role") == "case") & F.col("_p").isNotNull()
                 & (F.col("_s").isNull() | (F.col("_s") < F.col("_p.o"))))
    return m.select(version_key, F.col("_p.o").alias("plan_ordinal"), F.col("_p.i").alias("plan_id"),
                    F.col("ordinal").alias("case_ordinal"), F.col("item_id").alias("test_case_id"))


def case_count(classified: DataFrame) -> DataFrame:
    """Per document: project, strategy/plan/suite titles (' | ' in document
    order) and the number of case sections."""
    def titles(role: str) -> Column:
        picked = F.array_sort(F.collect_list(F.when(F.col("role") == role,
                                                    F.struct("ordinal", F.trim("title").alias("t")))))
        return F.when(F.size(picked) > 0, F.array_join(F.transform(picked, lambda x: x["t"]), " | "))

    g = classified.groupBy("uniform_resource_id").agg(
        F.first("uri").alias("uri"), F.first("project_name").alias("project_name"),
        titles("strategy").alias("strategies"), titles("plan").alias("plans"),
        titles("suite").alias("suites"),
        F.count(F.when(F.col("role") == "case", 1)).alias("n_cases"))
    return g


def _balanced(depth: int) -> str:
    """Pattern of text without blanks whose parentheses close, nested up to `depth`."""
    inner = r"[^()\s]++"
    for _ in range(depth):
        inner = rf"[^()\s]++|\((?:{inner})*+\)"
    return rf"(?:{inner})*+"


#: Markdown link `[label](target)`; the target may hold parentheses that close, or stand
#: in angle brackets, and be followed by a title in quotes.
LINK_RE = (r"""\[([^\]]*)\]\(\s*(?:<(?=[^<>]*>))?((?<=<)[^<>]*|""" + _balanced(8)
           + r""")>?(?:\s+(?:"[^"]*"|'[^']*'))?\s*\)""")


def evidence_links(classified: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Links in list items directly under evidence sections, with `exists`
    telling whether the target (without leading ../ or ./) is an ingested file
    or run result; external http(s) links get NULL. `known_paths` has one
    column `path`."""
    e = classified.filter(F.col("role") == "evidence").select(
        "uniform_resource_id", "ordinal", F.col("item_id").alias("test_case_id"), "body")
    items = f"flatten(transform({X.own_lists('body')}, el -> {X.list_item_rows('el.list')}))"
    link = X.lit(LINK_RE)
    links = F.expr(f"flatten(transform({items}, et -> arrays_zip("
                   f"regexp_extract_all(et.text, {link}, 1), regexp_extract_all(et.text, {link}, 2))))")
    x = e.select("uniform_resource_id", "ordinal", "test_case_id", F.posexplode(links).alias("i", "k"))
    x = x.select("uniform_resource_id", "ordinal", (F.col("i") + 1).cast("int").alias("pos"), "test_case_id",
                 F.col("k")["0"].alias("label"), F.col("k")["1"].alias("target"),
                 F.regexp_replace(F.col("k")["1"], r"^(\.\./|\./)+", "").alias("path"))
    known = known_paths.select("path").distinct().withColumn("_hit", F.lit(True))
    j = x.join(known, "path", "left")
    external = F.lower("target").rlike("^https?://")
    return j.select("uniform_resource_id", "ordinal", "pos", "test_case_id", "label", "target", "path",
                    F.when(external, F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce("_hit", F.lit(False))).alias("exists"))


def evidence_nesting_violations(classified: DataFrame) -> DataFrame:
    """Evidence sections with at least one section beneath them; in document
    order these follow right after it."""
    first = (classified.select("uniform_resource_id", (F.col("ordinal") - 1).alias("ordinal"),
                               F.col("title").alias("first_child_title")).distinct())
    parents = classified.filter((F.col("role") == "evidence") & (F.col("end_ordinal") > F.col("ordinal")))
    return parents.join(first, ["uniform_resource_id", "ordinal"]).select(
        "uniform_resource_id", "uri", "ordinal", "item_id",
        (F.col("end_ordinal") - F.col("ordinal")).cast("long").alias("n_children"), "first_child_title")
