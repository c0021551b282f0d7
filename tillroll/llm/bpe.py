"""Byte-level byte-pair encoding (BPE) and decoding using Spark higher-order functions.

Texts are split into words, and ranked merges are applied to distinct words only: once for the most frequent
words in the corpus, whose ids are then broadcast, and once per document block for the rest. Joining every word
to a lookup table would shuffle several times the corpus size. Python is used only to split and index words.
"""

import base64
import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunks import SPLIT_PATTERN
from tillroll.llm.columns import let, text_or_empty
from tillroll.llm.words import WordSplitter
from tillroll.sources import files

BLOCK_BYTES = 16 * 2**20
# Caps the number of broadcast words (long words are excluded); typically about 20 MB including token ids.
MAX_COMMON_WORDS = 500_000

# For words with more tokens than this, all occurrences of a pair are merged in one step.
_LONG_WORD_THRESHOLD = 32


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec. ``pieces`` holds each token's bytes in rank order, and a token's rank is also its id."""

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in files.read_text(spark, path).splitlines() if line
        )
        pieces_by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls(
            tuple(
                pieces_by_rank.get(rank, b"") for rank in range(max(pieces_by_rank) + 1)
            ),
            pattern,
        )

    def encode(
        self,
        documents: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = BLOCK_BYTES,
        common_words: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Return each row's key and the token ``ids`` of its full text. Null or empty text produces no tokens.

        There are no special tokens. Ties between overlapping pairs go to the leftmost. The cost per word is
        its length times its number of distinct merges, so long runs of a single character are cheap.
        """
        texts = documents.select(
            F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
        )
        splitter = WordSplitter(self.pattern, block_bytes)
        encode_words = self._word_encoder()
        top_words = splitter.common_words(texts, common_words, _LONG_WORD_THRESHOLD)
        blocks = splitter.blocks(
            texts,
            top_words.select("words", encode_words("bytes").alias("ids")).toArrow(),
        )

        def assemble_documents(encoded_words: Column) -> Column:
            def assemble_document(document: Column) -> Column:
                ids = F.flatten(
                    F.transform(
                        document.words, lambda word_index: encoded_words[word_index]
                    )
                )
                return F.struct(document.key.alias(key_col), ids.alias("ids"))

            return F.transform("documents", assemble_document)

        return blocks.select(
            F.inline(
                let(F.concat("known", encode_words("unknown")), assemble_documents)
            )
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that some ids stand for. Null stays null, and an id beyond the vocabulary is an error."""
        return _concat_pieces(ids, self.pieces)

    def packed(self, ids: Column | str) -> Column:
        """Pack token ids as little-endian unsigned 32-bit integers."""
        return _concat_pieces(
            ids, [rank.to_bytes(4, "little") for rank in range(len(self.pieces))]
        )

    def merges(self) -> dict[tuple[int, int], int]:
        """Return the merge table, mapping pairs of lower-ranked tokens to the multi-byte token they form.

        In a trained vocabulary, every multi-byte token has such a pair. A merge therefore never enables a
        lower-ranked one, so all occurrences of a word's lowest-ranked pair can be merged in one step.
        """
        seen_ranks = {
            piece: rank for rank, piece in enumerate(self.pieces) if len(piece) == 1
        }
        if len(seen_ranks) < 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        merges = {}
        for rank, piece in enumerate(self.pieces):
            if len(piece) > 1:
                parts = [piece[pos : pos + 1] for pos in range(len(piece))]
                while len(parts) > 2:
                    min_rank, pos = min(
                        (seen_ranks.get(a + b, math.inf), pos)
                        for pos, (a, b) in enumerate(pairwise(parts))
                    )
                    if min_rank == math.inf:
                        raise ValueError(
                            f"Token {rank} is not a merge of two earlier tokens."
                        )
                    parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
                merges[seen_ranks[parts[0]], seen_ranks[parts[1]]] = seen_ranks[
                    piece
                ] = rank
        return merges

    def _word_encoder(self) -> Callable[[str], Column]:
        """Return a function that encodes an array column of words, each a byte array, as token ids."""
        # Spark map lookups are linear scans, so bucket the ranks into an array of small maps.
        buckets = [{} for _ in range(1 << (len(self.pieces) - 1).bit_length())]
        for (left, right), rank in self.merges().items():
            buckets[left ^ right][left] = rank
        # Constant folding would serialize the map as half a million objects, adding seconds to every task.
        # Keep it as a single string literal and parse it once per row, since each row holds many words.
        parsed_buckets = let(
            F.lit(_to_compact_json(buckets)),
            lambda text: F.from_json(text, "array<map<string,int>>"),
        )
        byte_ids = _json_literal(
            [self.pieces.index(bytes([byte])) for byte in range(256)], "array<int>"
        )

        def encode_word(word: Column, rank_map: Column) -> Column:
            def get_rank(left: Column, right: Column) -> Column:
                return rank_map[left.bitwiseXOR(right)][left]

            ids = F.transform(word, lambda byte: byte_ids[byte])
            return F.when(
                F.size(word) > _LONG_WORD_THRESHOLD, _merge_long_word(ids, get_rank)
            ).otherwise(_merge_short_word(ids, get_rank))

        def encode_words(words_col: str) -> Column:
            ranks = parsed_buckets.cast("array<map<int,int>>")
            return let(
                ranks,
                lambda rank_map: F.transform(
                    words_col, lambda word: encode_word(word, rank_map)
                ),
            )

        return encode_words


def _merge_short_word(
    ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Merge the lowest-ranked pair at each step, looking up ranks only for the two affected pairs.

    The state is a null sentinel followed by one entry per token, holding the rank of its pair with the next token.
    """

    def make_entry(token: Column, next_token: Column) -> Column:
        return F.struct(token.alias("token"), get_rank(token, next_token).alias("rank"))

    def merge_step(entries: Column, _: Column) -> Column:
        def merge_at(pos: Column) -> Column:
            token = F.element_at(entries, pos).rank
            updated = F.array(
                make_entry(entries[pos - 2].token, token),
                make_entry(token, F.get(entries, pos + 1).token),
            )
            merged = F.concat(
                F.slice(entries, 1, pos - 2),
                updated,
                F.slice(entries, pos + 2, _LONG_WORD_THRESHOLD),
            )
            return F.when(pos.isNull(), entries).otherwise(merged)

        return let(_min_rank_position(entries.rank), merge_at)

    def apply_merges(tokens: Column) -> Column:
        initial_state = F.zip_with(
            F.array_prepend(tokens, F.lit(None).cast("int")), tokens, make_entry
        )
        return F.aggregate(
            tokens,
            initial_state,
            merge_step,
            lambda entries: F.slice(entries.token, 2, _LONG_WORD_THRESHOLD),
        )

    return let(ids, apply_merges)


def _merge_long_word(
    ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Merge all occurrences of the lowest-ranked pair per step. String replacement resolves overlaps left to right."""

    def make_state(tokens: Column, finished: bool) -> Column:
        return F.struct(tokens.alias("tokens"), F.lit(finished).alias("finished"))

    def merge_pair(tokens: Column, ranks: Column, pos: Column) -> Column:
        serialized = F.concat(
            F.lit("<"), F.array_join(tokens.cast("array<string>"), "><"), F.lit(">")
        )
        pair = F.format_string("<%d><%d>", tokens[pos - 1], tokens[pos])
        replaced = F.replace(serialized, pair, F.format_string("<%d>", ranks[pos - 1]))
        merged_tokens = F.split(F.btrim(replaced, F.lit("<>")), "><").cast("array<int>")
        return F.when(pos.isNull(), make_state(tokens, True)).otherwise(
            make_state(merged_tokens, False)
        )

    def merge_step(state: Column, _: Column) -> Column:
        pair_ranks = F.zip_with(
            state.tokens, F.slice(state.tokens, 2, F.size(state.tokens)), get_rank
        )
        next_state = let(
            pair_ranks,
            lambda ranks: let(
                _min_rank_position(ranks),
                lambda pos: merge_pair(state.tokens, ranks, pos),
            ),
        )
        return F.when(state.finished, state).otherwise(next_state)

    return F.aggregate(
        ids, make_state(ids, False), merge_step, lambda state: state.tokens
    )


def _min_rank_position(ranks: Column) -> Column:
    """Return the 1-based position of the first minimum rank, or null if no pair has a rank."""
    return F.array_position(ranks, F.array_min(ranks)).cast("int")


def _to_compact_json(value: Sequence) -> str:
    return json.dumps(value, separators=(",", ":"))


def _json_literal(value: Sequence, ddl: str) -> Column:
    """Pass a large constant to Spark as a single JSON string that the optimizer folds into a literal."""
    return F.from_json(F.lit(_to_compact_json(value)), ddl)


def _concat_pieces(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Concatenate the pieces for ``ids``. Joining them as strings preserves their bytes and takes linear time."""
    piece_lookup = _json_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    invalid_id_error = F.raise_error("An id is null or beyond the vocabulary.")
    token_bytes = F.transform(
        ids, lambda token: F.coalesce(F.get(piece_lookup, token), invalid_id_error)
    )
    return F.array_join(token_bytes.cast("array<string>"), "").cast("binary")
