"""Incrementally scan every version of every file for secrets, caching results in a ledger.

Texts are identified by their SHA-256 (``blob``) and rules by a hash of their definition. The ledger records the
spans each rule version found in each blob, including empty results. A run scans only the missing pairs: new blobs
with all rules, and known blobs with new or changed rules. The ledger stores offsets, never the secrets themselves.
Small batches read the ledger without shuffling it. Only Spark built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from tradehall.llm.corpus import content_hash, flatten_documents, text_or_empty
from tradehall.operators.joins import (
    SkewHint,
    lookup,
    prefilter_for_batch,
    apply_bloom_filter,
)
from tradehall.sources.extract import read_files
from tradehall.sources.folder import Folder
from tradehall.sources.scratch import materialize
from tradehall.table import Table, optional, required

# Filter out already scanned texts before the shuffle if the ratio of unseen blobs to input rows is at most this.
BLOOM_FILTER_THRESHOLD = 0.5

_FINDING_FIELDS = ("kind", "start", "end")
_SPAN_SCHEMA = StructType([optional("start", LongType()), optional("end", LongType())])
_LEDGER_TABLE = Table(
    "ledger",
    (
        required("blob", BinaryType()),
        required("rule", StringType()),
        required("spans", ArrayType(_SPAN_SCHEMA)),
    ),
)


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    The full match is reported if capture group ``measured`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    measured: int = 0

    @property
    def version(self) -> str:
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        measured=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# PEM private keys, JSON web tokens, bearer credentials, and passwords within URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*+(?:-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet store of scan results. Duplicates from interrupted or concurrent runs are harmless."""

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return ``file_versions`` with ``text`` replaced by ``blob`` and ``findings``.

        Other columns, such as path and commit, pass through unless they share a name with an output column. Nulls
        and duplicate rows are preserved. Text is scanned in full, with null treated as empty. Empty input gives
        empty output. Findings have a ``kind``, a ``start`` and an exclusive ``end`` in code points. They are sorted
        by start, then rule order, and findings from different rules may overlap.
        """
        hashed = file_versions.withColumn("blob", content_hash()).drop("text")
        blob_refs = materialize(
            hashed.select(struct("*").alias("doc"), "blob", _row_number())
        )
        pending = materialize(self.unseen(blob_refs))
        if num_pending := pending.count():
            contents = file_versions.select(
                content_hash().alias("blob"), text_or_empty().alias("text")
            )
            if num_pending <= BLOOM_FILTER_THRESHOLD * blob_refs.count():
                contents = apply_bloom_filter(contents, pending.select("blob"))
            self._scanned(contents, pending).write.mode("append").parquet(self.folder)

        findings = self._findings(blob_refs)
        empty_findings = array().cast(findings.schema["findings"].dataType)
        joined = lookup(blob_refs, findings, "blob", skew=SkewHint(blob_refs, "row"))
        return flatten_documents(joined, findings=coalesce("findings", empty_findings))

    def entries(self) -> DataFrame:
        """Return the ledger entries for the current rules: one row of ``spans`` per ``blob`` and ``rule`` version."""
        if not Folder(self.spark, self.folder).exists():
            return _LEDGER_TABLE.empty(self.spark)
        return read_files(self.spark, self.folder, _LEDGER_TABLE).filter(
            col("rule").isin(self._versions())
        )

    def unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the ``blobs`` not yet scanned by every current rule, with the missing rule versions in ``rules``."""
        scanned = prefilter_for_batch(blobs, self.entries().drop("spans"), "blob")
        applied_rules = scanned.groupBy("blob").agg(collect_set("rule").alias("seen"))
        current_rules = lit(self._versions())
        missing_rules = coalesce(
            array_except(current_rules, "seen"), current_rules
        ).alias("rules")
        joined = blobs.select("blob").distinct().join(applied_rules, "blob", "left")
        return joined.select("blob", missing_rules).filter(size("rules") > 0)

    def _scanned(self, contents: DataFrame, pending: DataFrame) -> DataFrame:
        """Scan the pending blobs and return the new ledger entries.

        Blobs are deduplicated before the single shuffle, and all later steps reuse its partitioning.
        """
        pairs = (
            contents.dropDuplicates(["blob"])
            .join(pending, "blob")
            .withColumn("rule", explode("rules"))
        )
        matches = coalesce(
            *(
                when(col("rule") == rule.version, _find_matches(rule))
                for rule in self.rules
            )
        )
        exploded = pairs.select(
            "blob", "rule", posexplode_outer(matches).alias("number", "match")
        )

        length = F.length("match.whole")
        running_window = (
            Window.partitionBy("blob", "rule")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        stride = (F.length("match.gap") + length).alias("stride")
        meets_min_length = (
            F.length("match.measured")
            >= self._by_rule([rule.min_length for rule in self.rules])
        ).alias("counts")
        match_offsets = exploded.select(
            "blob", "rule", "number", length.alias("length"), stride, meets_min_length
        )
        match_offsets = match_offsets.withColumn(
            "end", F.sum("stride").over(running_window)
        )
        span = when(
            col("counts"), struct((col("end") - col("length")).alias("start"), "end")
        )
        return match_offsets.groupBy("blob", "rule").agg(
            collect_list(span).alias("spans")
        )

    def _findings(self, blobs: DataFrame) -> DataFrame:
        rule_order = self._by_rule(range(len(self.rules)))
        kind = self._by_rule([rule.kind for rule in self.rules])
        entries = prefilter_for_batch(
            blobs, self.entries().filter(size("spans") > 0), "blob"
        )
        spans = entries.select(
            "blob", rule_order.alias("order"), kind.alias("kind"), inline("spans")
        )
        sorted_spans = sort_array(collect_set(struct("start", "order", "end", "kind")))
        findings = transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in _FINDING_FIELDS)),
        )
        return spans.groupBy("blob").agg(findings.alias("findings"))

    def _versions(self) -> list[str]:
        return [rule.version for rule in self.rules]

    def _by_rule(self, values: Sequence) -> Column:
        return map_from_arrays(lit(self._versions()), lit(list(values)))[col("rule")]


def _row_number() -> Column:
    """Return a row id for salting hot blobs. It is materialized before use so task retries see the same ids."""
    return monotonically_increasing_id().alias("row")


def _find_matches(rule: SecretRule) -> Column:
    """Return each match with the text since the previous one (used to compute offsets), or null if none match."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.measured).alias("measured"),
    )
    return when(rlike("text", pattern), matches)
