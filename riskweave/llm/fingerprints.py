"""Order MinHash fingerprints (Marcais et al., 2019), using only built-in Spark functions.

Standard MinHash treats a text as a set. Order MinHash numbers the occurrences of each k-mer and preserves the
text order of those it selects, so repeating or reordering passages lowers the similarity just as edits do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.columns import WORD_PATTERN, bind, count_less_than, tokenize

CHARACTER_PATTERN = "(?s)."

# Pack a hash and a position into one long to avoid sorting structs. No Spark array is longer than this.
_POSITION_MASK = 2**28 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``n_components`` hashes, each over ``n_selected`` k-mers of ``k`` tokens.

    Tokens are the matches of ``token_pattern``: words by default, or characters with ``CHARACTER_PATTERN``. Each
    numbered k-mer is hashed once onto a hash ring, and each component ranks the k-mers from its own offset on the ring.
    Every such ranking is a uniform permutation, so all components share a single sort.
    """

    k: int = 2
    n_selected: int = 2
    n_components: int = 64
    token_pattern: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.n_selected, self.n_components) < 1:
            raise ValueError("k, n_selected and n_components must be at least 1")

    def signature(self, text: Column | str) -> Column:
        """Return an ``array<int>`` signature. A text with fewer than ``k`` tokens, including null or empty, is one k-mer."""
        kmers = bind(tokenize(text, self.token_pattern), self._kmers)
        return bind(
            kmers,
            lambda hashes: bind(
                self._circle(hashes), lambda ring: self._components(hashes, ring)
            ),
        )

    def _kmers(self, tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))
        return F.transform(
            starts,
            lambda start: _pack(
                F.xxhash64(*(F.get(tokens, start + i) for i in range(self.k))), start
            ),
        )

    def _circle(self, kmers: Column) -> Column:
        """Build the hash ring: the sorted hashes of (k-mer, occurrence number).

        Sorting the k-mers first groups each one's occurrences in text order.
        """

        def hash_occurrences(sorted_kmers: Column) -> Column:
            def rehash(kmer: Column, index: Column) -> Column:
                is_repeat = F.get(sorted_kmers, index - 1) >= _unpack_hash(kmer)
                occurrence = F.when(
                    is_repeat, index - count_less_than(sorted_kmers, _unpack_hash(kmer))
                ).otherwise(0)
                return _pack(
                    F.xxhash64(F.lit(self.seed), _unpack_hash(kmer), occurrence),
                    _unpack_position(kmer),
                )

            return F.sort_array(F.transform(sorted_kmers, rehash))

        return bind(F.sort_array(kmers), hash_occurrences)

    def _components(self, kmers: Column, ring: Column) -> Column:
        def hash_selected_kmers(start_index: Column) -> Column:
            positions = (
                _unpack_position(ring[(start_index + i) % F.size(ring)]).cast("int")
                for i in range(self.n_selected)
            )
            return F.hash(
                F.transform(
                    F.sort_array(F.array(*positions)),
                    lambda position: _unpack_hash(kmers[position]),
                )
            )

        ring_offsets = F.lit(
            [2**64 * i // self.n_components - 2**63 for i in range(self.n_components)]
        )
        return F.transform(
            F.transform(ring_offsets, lambda offset: count_less_than(ring, offset)),
            hash_selected_kmers,
        )


def _unpack_hash(packed: Column) -> Column:
    return packed.bitwiseAND(~_POSITION_MASK)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)


def _pack(hash_value: Column, position: Column) -> Column:
    return _unpack_hash(hash_value).bitwiseOR(position)


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching components: 1 for identical texts and near 0 for unrelated ones."""
    matches = F.zip_with(
        signature, other, lambda left, right: (left == right).cast("int")
    )
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per component."""
    digits = F.transform(
        signature,
        lambda component: F.substring(F.lpad(F.hex(component), 16, "0"), 9, 8),
    )
    return F.lower(F.array_join(digits, ""))


def with_signatures(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``signature`` column, computed per row without a shuffle. Texts with no tokens all get the same signature."""
    return docs.withColumn("signature", sketch.signature("text"))
