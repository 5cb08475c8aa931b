"""Count tokens per document field or section using token offsets.

Tokens can cross section boundaries, so encoding each section separately gives counts that do not add up to
what a model sees. Instead, each text is encoded once in full. The tokens' character spans are then
interval-joined to the sections within the task, which avoids exploding tokens into rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from tickflow.llm.columns import let, prefix_sums, text_or_empty
from tickflow.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    flag_run_starts,
    split_batches,
    make_struct_list_array,
)
from tickflow.llm.tokenizing import broadcast_encoder

# Rules for assigning a token that overlaps multiple sections: to the first, the last, or the one with the
# largest character overlap (ties go to the first).
CROSSING_RULES = ("first", "last", "largest_overlap")

_RESULT_SCHEMA = """doc_id long, n_tokens long, n_crossing long, n_unassigned long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long>>"""


def line_sections() -> Column:
    """Return one section per line of ``text``, including its line break, named by its 1-based line number."""
    lines = regexp_extract_all(text_or_empty(), lit(r"[^\n]*\n|[^\n]+"), 0)
    line_lengths = transform(lines, lambda line: F.length(line))
    return let(
        line_lengths,
        lambda lengths: _build_consecutive_sections(
            transform(lengths, lambda _, i: i + 1), lengths, gap=0
        ),
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the ``fields`` columns, treating nulls as empty, and return the text and one section per field."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections = _build_consecutive_sections(
        lit(list(fields)), array(*map(F.length, values)), gap=len(separator)
    )
    return concat_ws(separator, *values), sections


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_file: str,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``sections`` with their token counts for each row, including duplicates.

    ``sections`` is an array of ``(name, start, end)`` in 0-based code points with an exclusive end. Sections are
    returned sorted by start and clipped to the text, with any overlap assigned to the earlier one. Sections with
    a null bound are skipped. ``n_crossing`` counts tokens that overlap multiple sections and are assigned to one
    by ``rule``. ``n_unassigned`` counts tokens that overlap none, so it and the section counts always sum to
    ``n_tokens``. Null or empty text has no tokens.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {CROSSING_RULES}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_section_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, token_starts, token_ends = encoder().encode_with_spans(
                Ragged.of_bytes(batch["text"])
            )
            yield _assign_tokens_to_sections(
                batch, Ragged(token_starts, token_ids.offsets), token_ends, rule
            )

    def to_sortable_struct(section: Column) -> Column:
        bounds = [
            section[bound].cast("long").alias(bound) for bound in ("start", "end")
        ]
        return struct(*bounds, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections,
        lambda section: section["start"].isNotNull() & section["end"].isNotNull(),
    )
    prepared_df = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        coalesce(
            sort_array(transform(valid_sections, to_sortable_struct)), array()
        ).alias("sections"),
    )
    return prepared_df.withColumn("n_chars", F.length("text")).mapInArrow(
        count_section_tokens, _RESULT_SCHEMA
    )


def _build_consecutive_sections(names: Column, lengths: Column, gap: int) -> Column:
    def build_section(part: Column) -> Column:
        end = part["total"] - gap
        return struct(
            part["name"].alias("name"),
            (end - part["length"]).alias("start"),
            end.alias("end"),
        )

    cumulative_lengths = prefix_sums(transform(lengths, lambda length: length + gap))
    parts = arrays_zip(names, lengths, cumulative_lengths).cast(
        "array<struct<name: string, length: long, total: long>>"
    )
    return transform(parts, build_section)


def _assign_tokens_to_sections(
    batch: pa.RecordBatch, token_starts: Ragged, token_ends: np.ndarray, rule: str
) -> pa.RecordBatch:
    """Assign tokens to sections by their code point offsets and return the result rows for ``batch``."""
    n_chars = batch["n_chars"].to_numpy()
    flat_sections = batch["sections"].flatten()
    sections = Ragged.of_lengths(
        flat_sections.field("start").to_numpy(),
        batch["sections"].value_lengths().to_numpy(),
    )

    # Shift offsets as if the texts were concatenated, so a single join covers the whole batch.
    text_starts = lengths_to_offsets(n_chars)[:-1]
    shift = text_starts[sections.owners]
    limit = n_chars[sections.owners]
    starts = shift + np.clip(sections.values, 0, limit)
    ends = np.maximum.accumulate(
        np.maximum(
            starts, shift + np.clip(flat_sections.field("end").to_numpy(), 0, limit)
        )
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    token_shift = np.repeat(text_starts, token_starts.lengths)
    counts, crossing_counts = _interval_join(
        token_starts.values + token_shift, token_ends + token_shift, starts, ends, rule
    )

    sections_with_counts = make_struct_list_array(
        sections.offsets,
        name=flat_sections.field("name"),
        start=starts - shift,
        end=ends - shift,
        n_tokens=counts,
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": token_starts.lengths,
            "n_crossing": sections.sum_of(crossing_counts),
            "n_unassigned": token_starts.lengths - sections.sum_of(counts),
            "sections": sections_with_counts,
        }
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's token count and the number of crossing tokens assigned to it by ``rule``.

    Tokens and sections must both be sorted ascending. Two binary searches find the range of tokens fully
    contained in a section, so only partial overlaps are expanded into (token, section) pairs.
    """
    overlap_lo = np.searchsorted(token_ends, starts, "right")
    overlap_hi = np.searchsorted(token_starts, ends)
    overlap_hi = np.where(ends > starts, overlap_hi, overlap_lo)
    contained_lo = np.clip(
        np.searchsorted(token_starts, starts), overlap_lo, overlap_hi
    )
    contained_hi = np.clip(
        np.searchsorted(token_ends, ends, "right"), contained_lo, overlap_hi
    )

    n_partial_overlaps = np.concatenate(
        [contained_lo - overlap_lo, overlap_hi - contained_hi]
    )
    token_indices = concat_ranges(
        np.concatenate([overlap_lo, contained_hi]), n_partial_overlaps
    )
    section_indices = np.repeat(np.tile(np.arange(len(starts)), 2), n_partial_overlaps)
    overlap = np.minimum(token_ends[token_indices], ends[section_indices]) - np.maximum(
        token_starts[token_indices], starts[section_indices]
    )
    sort_key = {
        "first": section_indices,
        "last": -section_indices,
        "largest_overlap": -overlap,
    }[rule]
    order = np.lexsort((section_indices, sort_key, token_indices))
    group_starts = np.flatnonzero(flag_run_starts(token_indices[order]))
    assigned_sections = section_indices[order][group_starts]
    is_crossing = np.diff(group_starts, append=len(order)) > 1
    counts = (
        contained_hi
        - contained_lo
        + np.bincount(assigned_sections, minlength=len(starts))
    )
    return counts, np.bincount(assigned_sections[is_crossing], minlength=len(starts))
