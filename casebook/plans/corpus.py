"""The hub frames of a test-evidence corpus, built in dependency order.

`Corpus(spark, root)` reads the ingested tables below `root` and exposes the
frames every report builds on: current documents (newest version per file),
their classified sections, case and evidence records, the case-status table,
and the same for every ingested version (history). Frames are lazily built
DataFrames; nothing is collected. With `hub`, the folder of a stored hub (see
casebook.streaming.report_hub), current sections and the history of all cases come from
there, unparsed.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.operators import documents as docs
from casebook.operators import evidence as ev
from casebook.operators import records as rec
from casebook.operators import sections as sec
from casebook.session import durable
from casebook.sources.tables import read_table
from casebook.streaming import report_hub as store

DOC_COLUMNS = ["uniform_resource_id", "uniform_resource_transform_id", "uri", "file_basename",
               "last_modified_at", "ingested_at"]


class Corpus:
    def __init__(self, spark: SparkSession, root: str, hub: str | None = None):
        self.spark = spark
        self.root = root
        self.hub = hub

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def resource(self) -> DataFrame:
        return self.table("uniform_resource")

    @cached_property
    def transform(self) -> DataFrame:
        return self.table("uniform_resource_transform")

    @cached_property
    def path(self) -> DataFrame:
        return self.table("fs_path_entry")

    # -- current documents -------------------------------------------------
    def snapshot(self) -> DataFrame:
        """Newest version per uri with front matter and cleaned JSON."""
        meta = docs.snapshot_versions(self.resource, self.transform, self.path)
        return docs.with_cleaned_json(meta, self.transform)

    def classified(self, role_pairs: list[tuple[int, str]] | None = None) -> DataFrame:
        """Classified sections of current documents (one row per section and
        matching role). With `role_pairs` ((depth, role) pairs), that map
        replaces every document's own front matter."""
        snap = self.snapshot()
        if role_pairs is None:
            roles = sec.role_entries(F.col("frontmatter"))
        else:
            pairs = sorted(set(role_pairs))
            roles = F.array(*[F.struct(F.lit(r).cast("string").alias("role"), F.lit(d).cast("int").alias("depth"))
                              for d, r in pairs]) if pairs else F.array().cast(T.ArrayType(sec.ROLE_ENTRY))
        return sec.explode_sections(snap, roles=roles)

    def classified_hub(self) -> DataFrame:
        """Classified sections without their bodies: the stored hub if there is
        one, else materialised once (in the shared checkpoint folder), so that a
        report that reads them several times parses the corpus once."""
        return store.read_hub(self.spark, self.hub) if self.hub else durable(sec.slim_sections(self.classified()))

    def _fields(self) -> DataFrame:
        """Classified sections for reports that read them once."""
        return store.read_hub(self.spark, self.hub) if self.hub else self.classified()

    def evidence_records(self) -> DataFrame:
        return rec.evidence_records(self._fields())

    def case_records(self) -> DataFrame:
        return rec.case_records(self._fields())

    def case_status(self, version_order: bool = False) -> DataFrame:
        """One row per (document, case id): the rebuilt case-status table."""
        return ev.case_status(self._fields(), version_order)

    def latest_evidence(self, version_order: bool = False) -> DataFrame:
        return ev.latest_evidence(self.evidence_records(), version_order)

    # -- every version -----------------------------------------------------
    def versions(self, ranked: bool = True) -> DataFrame:
        return docs.versions(self.resource, self.transform, self.path, ranked)

    def history_docs(self, ranked: bool = True, fields_only: bool = False) -> DataFrame:
        """Every version (with rn when ranked) and the cleaned JSON of its transform, or
        with `fields_only` its sections with nothing but what their fields come from: then
        the join with the versions moves that instead of whole documents."""
        read = partial(sec.read_sections, fields_only=True) if fields_only else None
        return docs.with_cleaned_json(self.versions(ranked), self.transform, read)

    def classified_history(self, ranked: bool = True, fields_only: bool = False) -> DataFrame:
        return sec.explode_sections(self.history_docs(ranked, fields_only),
                                    roles=sec.role_entries(F.col("frontmatter")))

    def evidence_records_history(self, ranked: bool = True) -> DataFrame:
        return rec.evidence_records(self.classified_history(ranked, fields_only=True),
                                    extra=("uniform_resource_transform_id", "rn", "last_modified_at"))

    def evidence_of_all_versions(self) -> DataFrame:
        """Evidence records of every version, without ranks."""
        return store.stored_evidence(self.spark, self.hub) if self.hub else self.evidence_records_history(ranked=False)

    def evidence_as_of(self) -> DataFrame:
        """State of every case at every ingestion time."""
        if self.hub:
            return ev.intervals_as_of(store.read_history(self.spark, self.hub), store.stored_times(self.spark, self.hub))
        times = docs.ingestion_times(self.resource, self.transform, self.path)
        return ev.evidence_as_of(ev.version_states(self.evidence_of_all_versions()), times)

    def latest_ingestion(self) -> DataFrame:
        v = (self.resource.select("uniform_resource_id", "created_at")
             .join(self.transform.select("uniform_resource_id"), "uniform_resource_id", "left_semi")
             .join(self.path.select("uniform_resource_id"), "uniform_resource_id", "left_semi"))
        return v.agg(F.max("created_at").alias("ingested_at"))
