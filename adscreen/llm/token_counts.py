"""Incremental token counting, which avoids re-encoding whole documents after edits.

:func:`index_tokens` encodes a corpus once and stores a :class:`TokenTree` with each text. The result
can be persisted, and :func:`apply_edits` updates it for each revision. Neither function shuffles.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscreen.llm.token_tree import TokenTree
from adscreen.llm.words import iter_row_chunks

# Pre-tokenization pattern used by GPT-2 and related models.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_PRETOKEN_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and its pre-tokenization pattern. Special tokens are encoded as ordinary text."""

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = GPT2_PATTERN) -> "Tokenizer":
        """Load a ``.tiktoken`` file. The vocabulary is serialized with the tasks, so executors do not need the file."""
        with open(path, "rb") as vocab_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, vocab_file)
                },
                pattern,
            )

    def open(self) -> tuple["regex.Pattern", Callable[[str], int]]:
        """Return the compiled pattern and a cached function that counts the tokens in one pre-token."""
        encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        count_tokens = lru_cache(_PRETOKEN_CACHE_SIZE)(
            lambda pretoken: len(encoding.encode_ordinary(pretoken))
        )
        return regex.compile(self.pattern), count_tokens


def index_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` to ``docs(text)``, replacing any existing columns with those names.

    A null text has zero tokens.
    """
    result_type = pa.struct({"token_tree": pa.binary(), "n_tokens": pa.int64()})

    @F.arrow_udf("token_tree binary, n_tokens long")
    def index_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer.open()
        for texts in batches:
            trees = (
                TokenTree.build(text or "", *encoder)
                for rows in iter_row_chunks(texts)
                for (text,) in rows
            )
            yield pa.array(
                [(tree.to_bytes(), tree.n_tokens) for tree in trees], result_type
            )

    result = index_tokens_udf("text")
    return docs.withColumns({name: result[name] for name in result_type.names})


def apply_edits(indexed_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's ``edits`` to the output of :func:`index_tokens` or of a previous call.

    ``edits`` is a list of ``(start, length, replacement)`` in code points. Edits are applied in order, so
    each offset refers to the text after all earlier edits. Updates ``text``, ``token_tree`` and ``n_tokens``,
    drops ``edits``, and adds ``reencoded_chars``, the number of characters re-encoded.

    Ranges are clamped to the text. A null list, edit or start is a no-op, a null length is 0 and a
    null replacement is empty. A null text is treated as empty, and stays null if the result is empty.
    """
    result_type = pa.struct(
        {
            "text": pa.string(),
            "token_tree": pa.binary(),
            "n_tokens": pa.int64(),
            "reencoded_chars": pa.int64(),
        }
    )

    @F.arrow_udf("text string, token_tree binary, n_tokens long, reencoded_chars long")
    def apply_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = tokenizer.open()
        for columns in batches:
            chunks = (
                [_apply_row_edits(*row, encoder) for row in rows]
                for rows in iter_row_chunks(*columns)
            )
            yield pa.concat_arrays([pa.array(chunk, result_type) for chunk in chunks])

    result = apply_edits_udf("text", "token_tree", F.col("edits").cast(EDITS_TYPE))
    return indexed_docs.withColumns(
        {name: result[name] for name in result_type.names}
    ).drop("edits")


def _apply_row_edits(
    original_text: str | None,
    tree_bytes: bytes,
    edits: list[dict] | None,
    encoder: tuple,
) -> tuple:
    text = original_text or ""
    tree = TokenTree.from_bytes(tree_bytes)
    reencoded_chars = 0
    if tree.chars[1] != len(text):
        raise ValueError("a text has changed since its token tree was built")
    for edit in edits or ():
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            text = text[:start] + (edit["replacement"] or "") + text[end:]
            reencoded_chars += tree.update(text, start, end - start, *encoder)
    return (
        text if text or original_text is not None else None,
        tree.to_bytes(),
        tree.n_tokens,
        reencoded_chars,
    )
