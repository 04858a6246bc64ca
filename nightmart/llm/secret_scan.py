"""Detect credentials in text and use their provenance to classify which are live, using only SQL functions.

A value that appears under many owners is treated as copied from documentation. A random-looking value with
a single owner is likely to be live. Candidates are hashed as they are extracted, so the scan never shuffles
or stores a credential in plaintext.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from nightmart.llm.frames import text_or_empty
from nightmart.operators.joins import skew_aware_join
from nightmart.sources.scratch import materialize

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture ``group`` is a candidate secret if it has at least ``least_length`` characters.

    The group must end the match. Matches of base rules are always reported. The other rules are less precise,
    so their matches are reported only if they look random and are not widely copied.
    """

    name: str
    pattern: str
    group: int = 0
    least_length: int = 1
    is_base: bool = False


# Credential detection rules. Spans with the same start are sorted in this order.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
        is_base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", is_base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", is_base=True),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
        group=1,
    ),
    SecretRule("opaque", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{24,}"),
)

# Keywords that mark a value as a placeholder.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|123456"
)

# Key input rows by both id and text hash, so rows with null or duplicate ids don't get each other's spans.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]

_CHUNK_CHARS = 256


@dataclass(frozen=True)
class Provenance:
    """A document's repository and owner columns, and the thresholds for treating a value as a widely copied example.

    Null owners and repositories are treated as unknown and do not count towards the thresholds.
    """

    repository: Column
    owner: Column
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    docs: DataFrame,
    provenance: Provenance,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` found in each full text, sorted by start and then rule order.

    Each span has the ``start`` and ``end`` of its value (code points, end exclusive), the ``match_start`` of the
    full match, including any prefix such as ``password=``, its ``kind`` (rule name), ``is_base``, the counts of
    ``repositories`` and ``owners`` with the same value anywhere in ``docs``, and a ``verdict``:

    - ``example``: widely copied;
    - ``live``: random-looking, with at most one owner;
    - ``suspect``: any other match that is random-looking or comes from a base rule.

    Returns one row per row of ``docs``, including duplicates and null ids. A null or empty text
    has no spans.
    """
    keyed = docs.select(*_row_key(id_col, text_col))
    joined = skew_aware_join(
        keyed,
        _spans_by_row(docs, provenance, id_col, text_col),
        _ROW_KEY_COLUMNS,
        "left",
        null_safe=True,
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def mask_secrets(
    docs: DataFrame,
    provenance: Provenance,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace every secret span in ``docs`` with ``MASK``, except widely copied examples.

    Overlapping spans share one mask. All rows and columns are preserved, and a null text stays null. When a text
    changes, ``length_col`` is updated to its new character count. All other rows are unchanged.
    """
    keyed = docs.select(struct("*").alias("row"), *_row_key(id_col, text_col))
    joined = skew_aware_join(
        keyed,
        _spans_by_row(docs, provenance, id_col, text_col),
        _ROW_KEY_COLUMNS,
        "left",
        null_safe=True,
    )
    text = col("row")[text_col]
    spans = F.filter("spans", lambda span: span.verdict != "example")
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    joined = joined.withColumn("chunks", when(size(spans) > 0, chunks))
    unmasked_parts = transform(
        F.filter(spans, lambda span: span.start >= span.masked_to),
        lambda span: _substring_from_chunks(col("chunks"), span.masked_to, span.start),
    )
    tail = _substring_from_chunks(col("chunks"), array_max(spans["end"]), length(text))
    joined = joined.withColumn(
        "masked",
        when(size(spans) > 0, array_join(array_append(unmasked_parts, tail), MASK)),
    )
    row = col("row").withField(text_col, coalesce("masked", text))
    if length_col:
        row = row.withField(
            length_col, coalesce(length("masked"), col("row")[length_col])
        )
    return joined.select(row.alias("row")).select("row.*")


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from a text's ``chunks``, since ``substr`` would rescan the full text for every span."""
    first_chunk, last_chunk = (
        floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    enclosing_text = array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return substr(enclosing_text, start % _CHUNK_CHARS + 1, end - start)


def _spans_by_row(
    docs: DataFrame, provenance: Provenance, id_col: str, text_col: str
) -> DataFrame:
    """Return sorted ``spans`` for each row that has any. ``masked_to`` is the maximum end of earlier masked spans."""
    candidates = materialize(
        _find_candidates(docs, provenance, id_col, text_col), "candidates"
    )
    # Deduplicate repositories and owners before counting, which spreads a widely copied value across partitions.
    provenance_counts = (
        candidates.unpivot("secret_hash", ["repository", "owner"], "role", "holder")
        .distinct()
        .groupBy("secret_hash")
        .agg(
            count(when(col("role") == "repository", col("holder"))).alias(
                "repositories"
            ),
            count(when(col("role") == "owner", col("holder"))).alias("owners"),
        )
    )
    num_owners = col("owners")
    num_repositories = col("repositories")
    is_example = (num_owners >= provenance.example_owners) & (
        num_repositories >= provenance.example_repositories
    )
    is_live = col("looks_random") & (num_owners <= 1)
    classified = skew_aware_join(
        _locate_candidates(candidates), provenance_counts, ["secret_hash"]
    ).withColumns(
        {
            "verdict": when(is_example, "example")
            .when(is_live, "live")
            .otherwise("suspect"),
            "kind": get(lit([rule.name for rule in SECRET_RULES]), "kind_no"),
            "is_base": get(lit([rule.is_base for rule in SECRET_RULES]), "kind_no"),
        }
    )

    preceding = (
        Window.partitionBy(*_ROW_KEY_COLUMNS)
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    masked_end = when(col("verdict") != "example", col("end"))
    spans = (
        classified.filter(col("is_base") | (col("looks_random") & ~is_example))
        .withColumn("masked_to", coalesce(F.max(masked_end).over(preceding), lit(0)))
        .filter(col("is_base") | (col("end") > col("masked_to")))
    )
    span = struct(
        "start",
        "kind_no",
        "end",
        "kind",
        "is_base",
        "verdict",
        "repositories",
        "owners",
        "masked_to",
        "match_start",
    )
    return materialize(
        spans.groupBy(*_ROW_KEY_COLUMNS).agg(
            array_sort(collect_list(span)).alias("spans")
        ),
        "spans",
    )


def _find_candidates(
    docs: DataFrame, provenance: Provenance, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per match with its provenance, value hash and ``advance`` past the end of the previous match."""
    text = text_or_empty(text_col)
    matched = docs.select(
        *_row_key(id_col, text_col),
        provenance.repository.cast("string").alias("repository"),
        provenance.owner.cast("string").alias("owner"),
        text.alias("text"),
        *(
            regexp_extract_all(text, lit(rule.pattern), 0).alias(rule.name)
            for rule in SECRET_RULES
        ),
    )
    matches = concat(
        *(_matches(rule_idx, rule) for rule_idx, rule in enumerate(SECRET_RULES))
    )
    return (
        matched.select(*_ROW_KEY_COLUMNS, "repository", "owner", inline(matches))
        .withColumns({"length": length("value"), "secret_hash": sha2("value", 256)})
        .withColumn("looks_random", _looks_random(col("value")))
        .drop("value")
    )


def _matches(rule_idx: int, rule: SecretRule) -> Column:
    """Build one struct per match. SQL has no function for all match offsets, so ``split`` supplies the gaps instead."""
    matches = col(rule.name)
    gaps = when(
        size(matches) > 0, F.slice(split("text", rule.pattern), 1, size(matches))
    ).otherwise(matches)
    return transform(
        gaps,
        lambda gap, idx: struct(
            lit(rule_idx).alias("kind_no"),
            idx.alias("place"),
            (length(gap) + length(matches[idx])).alias("advance"),
            length(matches[idx]).alias("match_length"),
            _extract_value(matches[idx], rule).alias("value"),
        ),
    )


def _extract_value(match: Column, rule: SecretRule) -> Column:
    """Extract the rule's capture group, dropping any lookahead because ``match`` lacks the trailing context."""
    return (
        regexp_extract(match, rule.pattern.partition("(?=")[0], rule.group)
        if rule.group
        else match
    )


def _locate_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` offsets, then filter by minimum length. Shorter matches only contribute to offsets."""
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*_ROW_KEY_COLUMNS, "kind_no").orderBy("place"))
        .cast("int")
    )
    return (
        candidates.drop("repository", "owner")
        .distinct()
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .filter(
            col("length")
            >= get(lit([rule.least_length for rule in SECRET_RULES]), "kind_no")
        )
    )


def _looks_random(value: Column) -> Column:
    """Check for several letter/digit transitions, many distinct characters and no placeholder keyword."""
    has_transitions = (
        regexp_count(value, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) >= 3
    )
    return (
        has_transitions
        & (size(array_distinct(split(value, ""))) >= 8)
        & ~value.rlike(_PLACEHOLDER)
    )


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [
        col(id_col).alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]
