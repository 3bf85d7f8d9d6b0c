"""Exact token counts for every prefix of a text, for a SentencePiece BPE model.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. So of the tokens that end a prefix, only one is compatible with the last token of
the preceding prefix, and a single dynamic programming pass counts all prefixes. Truncation and
token budget queries are then column expressions over the stored counts. Counts are not monotonic:
they can decrease when a longer prefix completes a word.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nextshelf.kernels.arrays import list_lengths
from nextshelf.llm.kernels.blocks import iter_blocks
from nextshelf.llm.kernels.fragments import FragmentCache
from nextshelf.llm.text import text_or_empty
from nextshelf.llm.workers import WorkerCache

SPACE_MARK = "▁"
PAIR_CACHE_SIZE = 2**17

# A model must leave this text unchanged, apart from escaping spaces and adding a leading one.
NORMALISATION_PROBE = " A  ﬁ\tＡ \n "


def count_prefix_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``prefix_tokens``, where entry i is the token count of the first i characters, and
    ``n_tokens``, its last entry. BOS and EOS tokens are not counted.

    The model must be BPE with byte fallback and no normalisation; only the driver needs the file.
    Each row is counted independently and in full, so ids and duplicates have no effect. A null or
    empty text produces ``[0]``. Existing output columns are overwritten, and empty input produces
    empty output.
    """
    model_bytes = Path(model_path).read_bytes()
    _validate_model(SentencePieceProcessor(model_proto=model_bytes))
    counter = WorkerCache(docs.sparkSession, PrefixCounter(model_bytes))

    @F.arrow_udf("array<int>")
    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(counter.value.count, iter_blocks(batches))

    docs_with_counts = docs.withColumn("prefix_tokens", count_batches(text_or_empty()))
    return docs_with_counts.withColumn(
        "n_tokens", F.element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters when encoded on their own."""
    last_index = F.size("prefix_tokens") - 1
    return F.col("prefix_tokens")[
        F.greatest(F.least(F.lit(n_chars), last_index), F.lit(0))
    ]


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = F.transform(
        "prefix_tokens", lambda n, i: F.when(n <= budget, i).otherwise(0)
    )
    full_text_fits = F.element_at("prefix_tokens", -1) <= budget
    return F.when(full_text_fits, F.size("prefix_tokens") - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncated_to(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left(F.col("text"), max_chars_within_budget(budget))


def _validate_model(model: SentencePieceProcessor) -> None:
    expected = f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
    if model.normalize(NORMALISATION_PROBE) != expected or not model.is_byte(
        model["<0x0A>"]
    ):
        raise ValueError(
            "prefix counts need a model with byte fallback that does not normalise"
        )
    if not model.is_unknown(model["\n"]):
        raise ValueError(
            "prefix counts need a model in which no piece holds a line break"
        )


class PrefixCounter:
    """Counts prefix tokens. Each Python worker loads the model once and caches frequent words."""

    def __init__(self, model_file: bytes):
        self._model_file = model_file

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Count tokens per prefix. The model's leading space represents the empty prefix."""
        prefixed_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        fragments, bounds = self._memo.apply(
            pc.replace_substring(prefixed_texts, SPACE_MARK, " ")
        )
        deltas = pa.ListArray.from_arrays(
            fragments.offsets.take(bounds), fragments.flatten()
        )
        starts = deltas.offsets.to_numpy()[:-1]
        counts = np.cumsum(deltas.values.to_numpy(), dtype=np.int32)
        counts -= np.repeat(
            np.r_[0, counts[starts[1:] - 1]].astype(np.int32), list_lengths(deltas)
        )
        counts[starts] = 0
        return pa.ListArray.from_arrays(deltas.offsets, counts)

    def _steps(self, fragment: str) -> list[int]:
        """Return the token count delta for each character."""
        suffixes = self._endings
        is_valid_pair = self._stay_apart
        last_tokens, counts = [""], [0]
        for end, character in enumerate(fragment, 1):
            start = end - 1
            while start >= 0 and (token := fragment[start:end]) in suffixes:
                if suffixes[token] and is_valid_pair(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    break
                start -= 1
            else:
                last_tokens.append("")
                counts.append(counts[-1] + len(character.encode()))
        return [after - before for before, after in pairwise(counts)]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_file)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        model = self._model
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return {
            piece.replace(SPACE_MARK, " "): i
            for piece, i in zip(model.id_to_piece(ids), ids)
        }

    @cached_property
    def _endings(self) -> dict[str, bool]:
        """Map every suffix of a vocabulary piece to whether it is itself a piece."""
        pieces = self._piece_ids
        return {
            p[start:]: p[start:] in pieces for p in pieces for start in range(len(p))
        }

    @cached_property
    def _stay_apart(self):
        """Cached check that two concatenated tokens encode back to the same pair. A newline keeps
        them from merging with the leading space. An empty first token checks the second alone.
        """

        @lru_cache(PAIR_CACHE_SIZE)
        def is_valid_pair(first: str, second: str) -> bool:
            expected = [self._piece_ids[token] for token in (first, second) if token]
            return self._model.encode(f"\n{first}{second}")[2:] == expected

        return is_valid_pair

    @cached_property
    def _memo(self) -> FragmentCache:
        """Fragment cache that splits at character boundaries whose byte pair is in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        vocab_byte_pairs = {
            pair for piece in self._piece_ids for pair in pairwise(piece.encode())
        }
        can_split[tuple(zip(*vocab_byte_pairs))] = False
        return FragmentCache(can_split, self._steps)
