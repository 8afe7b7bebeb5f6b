"""Infer heading roles for documents that carry no depth-to-role map.

The significant sections of a test plan announce themselves: evidence sections
hold a metadata block with `cycle`/`status`, cases a block with
`execution-type`/`tags` (or an `@id` with a requirement), suites and plans
blocks with `suite-*`/`plan-*` keys, projects a `tenantid`. Each heading depth
of a document votes with the signals of its sections; depths without signals
take their role from the significant depths around them: the shallowest depth
is the project, and depths between the project and the cases are, from the
cases upward, suite, plan and strategy (the authoring patterns with three to six
levels). The result is a depth-to-role map per document, applied like a
declared one. Per document only one small array (at most one entry per depth)
is gathered, so the work stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.sections import first_fields

#: Roles a heading can take, from the top of a document down.
ROLE_ORDER = ["project", "strategy", "plan", "suite", "case", "evidence"]


def _signal(f: str = "_f") -> F.Column:
    def has(k: str) -> str:
        return f"exists({f}, sf -> sf.key = '{k}')"

    return F.expr(
        f"CASE WHEN {has('cycle')} OR {has('cycle-date')} THEN 'evidence' "
        f"WHEN {has('execution-type')} OR {has('tags')} THEN 'case' "
        f"WHEN {has('suite-name')} OR {has('suite-date')} THEN 'suite' "
        f"WHEN {has('plan-name')} OR {has('plan-date')} THEN 'plan' "
        f"WHEN {has('tenantid')} THEN 'project' "
        f"WHEN item_id IS NOT NULL AND {has('requirementid')} THEN 'case' END")


def discover_role_map(sections: DataFrame, doc_key: str = "uniform_resource_id") -> DataFrame:
    """(doc, depth, role) inferred from the sections of each document."""
    s = sections if "_f" in sections.columns else sections.withColumn("_f", first_fields("body"))
    s = s.withColumn("_sig", _signal())
    votes = (s.groupBy(doc_key, "depth", "_sig").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(doc_key, "depth")
             .agg(F.max_by(F.col("_sig"), F.struct(F.col("_sig").isNotNull(), "n")).alias("sig")))
    per_doc = votes.groupBy(doc_key).agg(
        F.array_sort(F.collect_list(F.struct("depth", "sig"))).alias("d"))
    # The case depth anchors the unsignalled depths above it.
    role_map = per_doc.select(doc_key, F.expr("""
        transform(d, x -> named_struct('depth', x.depth, 'role', coalesce(x.sig,
          CASE WHEN x.depth = d[0].depth THEN 'project'
               WHEN x.depth < coalesce(array_min(transform(filter(d, y -> y.sig = 'case'), y -> y.depth)), 99)
               THEN try_element_at(filter(array('suite', 'plan', 'strategy'),
                                      r -> NOT exists(d, z -> z.sig = r)),
                               CAST(size(filter(d, y -> y.sig IS NULL AND y.depth > x.depth
                                   AND y.depth < coalesce(array_min(transform(filter(d, w -> w.sig = 'case'),
                                                                               w -> w.depth)), 99))) + 1 AS INT))
          END)))""").alias("m"))
    return (role_map.select(doc_key, F.explode("m").alias("e"))
            .select(doc_key, F.col("e.depth").alias("depth"), F.col("e.role").alias("role"))
            .filter(F.col("role").isNotNull()))


def discover_roles(sections: DataFrame, doc_key: str = "uniform_resource_id") -> DataFrame:
    """Sections with the inferred role (NULL where nothing applies)."""
    m = discover_role_map(sections, doc_key)
    return sections.join(m, [doc_key, "depth"], "left")
