"""Detect licence texts and notices in documents by aligning them with templates.

Each task first runs a vectorized count of the template words in each candidate window of its texts. The count is an
upper bound on coverage, so only windows that could match go through word-level alignment.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm import arrays
from featureworks.llm.bloom import BloomFilter
from featureworks.llm.documents import make_text_udf
from featureworks.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from featureworks.llm.patience import align
from featureworks.llm.texts import WordBatch

MIN_COVERAGE = 0.8
# Maximum ratio of match length to template length, allowing for names and other insertions.
MAX_STRETCH = 1.3

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``license_matches``, sorted best first, and the best match's ``license`` and ``coverage`` to each row.

    Coverage is the fraction of a template's words aligned with the text, ignoring case and punctuation. Each match
    also includes the code point range from its first to its last aligned word. When matches overlap, the one with the
    highest score (aligned words minus missing and inserted words) is kept, with ties going to the earlier template.

    Only ``text`` is read, and duplicate rows are preserved. A text with no match, including a null or empty one,
    gets an empty list, a null licence and a coverage of 0.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must lie in (0, 1].")
    scan_udf = make_text_udf(
        docs.sparkSession,
        _LicenseScanner(templates, min_coverage).scan,
        _MATCHES_SCHEMA,
    )
    best_match = F.get("license_matches", 0)
    scanned = docs.withColumn("license_matches", scan_udf("text"))
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )


class _LicenseMatch(NamedTuple):
    """A candidate match that sorts best first. ``first`` and ``last`` are word indices across the whole batch."""

    flaws: int
    template: int
    first: int
    last: int
    coverage: float


class _LicenseScanner:
    """Matches batches of texts against templates encoded as token IDs."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        words = WordBatch.normalised(
            pa.array([template.text for template in templates], pa.string())
        )
        keywords = WordBatch.normalised(
            pa.array([template.key_words for template in templates], pa.string())
        )
        self.vocabulary = np.unique(words.hashes.view(np.int64))
        self.filter = BloomFilter.of_array(self.vocabulary)
        self.names = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.wordings, self.key_words = (
            [
                self._codes(batch)[start:end].tolist()
                for start, end in zip(batch.bounds, batch.bounds[1:])
            ]
            for batch in (words, keywords)
        )
        if not all(
            tokens and set(required) <= set(tokens)
            for tokens, required in zip(self.wordings, self.key_words)
        ):
            raise ValueError(
                "A template needs at least one word, and must contain its key words."
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the non-overlapping licence matches for each text."""
        words = WordBatch.normalised(texts)
        token_ids = self._codes(words)
        in_vocab = np.flatnonzero(token_ids >= 0)
        by_token_id = in_vocab[
            np.argsort(
                token_ids[in_vocab].astype(np.min_scalar_type(len(self.vocabulary))),
                kind="stable",
            )
        ]
        postings = np.split(
            by_token_id,
            np.cumsum(np.bincount(token_ids[in_vocab], minlength=len(self.vocabulary))),
        )

        is_covered = np.zeros(len(token_ids), bool)
        selected = []
        candidates = (
            match
            for idx in range(len(self.names))
            for match in self._matches(idx, words, token_ids, postings)
        )
        for match in sorted(candidates):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        selected.sort(key=lambda match: words.owners[match.first])

        first_words, last_words = (
            np.array([(match.first, match.last) for match in selected], np.int64)
            .reshape(-1, 2)
            .T
        )
        text_indices = words.owners[first_words]
        starts, ends = words.texts.char_offsets(
            np.array([words.starts[first_words], words.ends[last_words]]), text_indices
        )
        fields = {
            "license": pa.array(
                [self.names[match.template] for match in selected], pa.string()
            ),
            "coverage": pa.array([match.coverage for match in selected], pa.float64()),
        }
        matches = arrays.to_struct_array(fields | {"start": starts, "end": ends})
        return arrays.to_list_array(
            matches, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    def _codes(self, words: WordBatch) -> np.ndarray:
        """Return each word's token ID in the template vocabulary, or -1 if it is out of vocabulary."""
        hashes = words.hashes.view(np.int64)
        token_ids = np.full(len(hashes), -1)
        candidates = self.filter.possible_members(hashes)
        token_ids[candidates] = arrays.lookup_sorted(
            self.vocabulary, hashes[candidates]
        )
        return token_ids

    def _matches(
        self,
        template_idx: int,
        words: WordBatch,
        token_ids: np.ndarray,
        postings: Sequence[np.ndarray],
    ) -> Iterator[_LicenseMatch]:
        template = self.wordings[template_idx]
        keywords = set(self.key_words[template_idx])
        if not all(len(postings[token_id]) for token_id in keywords):
            return
        min_aligned = math.ceil(self.min_coverage * len(template) - 1e-9)
        window_size = int(MAX_STRETCH * len(template))
        # Prefix filter: the number of missing words is bounded, so a match must start with one of the template's first few.
        starts = np.concatenate(
            [
                postings[token_id]
                for token_id in set(template[: len(template) - min_aligned + 1])
            ]
        )
        ends = np.minimum(starts + window_size, words.bounds[words.owners[starts] + 1])
        n_missing = np.zeros(len(starts), np.int64)
        for token_id, count in sorted(
            Counter(template).items(), key=lambda item: len(postings[item[0]])
        ):
            n_present = np.searchsorted(postings[token_id], ends) - np.searchsorted(
                postings[token_id], starts
            )
            n_missing += np.maximum(count - n_present, 0)
            is_candidate = (n_missing <= len(template) - min_aligned) & (
                n_present >= (token_id in keywords)
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            n_missing = n_missing[is_candidate]
            if not len(starts):
                return
        for start, end in zip(starts.tolist(), ends.tolist()):
            pairs = align(token_ids[start:end].tolist(), template)
            if len(pairs) >= min_aligned and keywords <= {
                template[pos] for _, pos in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                n_unaligned = len(template) + (last - first + 1) - 2 * len(pairs)
                yield _LicenseMatch(
                    n_unaligned - len(pairs),
                    template_idx,
                    first,
                    last,
                    len(pairs) / len(template),
                )
