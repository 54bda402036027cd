"""Document fingerprints of closed syncmers (Edgar, 2021), in built-in functions only.

A text is a string of symbols, which are its words or, in scripts written without spaces, its characters. A k-mer
is a run of `k` symbols. It is a closed syncmer if the smallest of its inner runs of `s` symbols, by hash, is the
first or the last. That depends on nothing around it, so a passage has the same anchors in every document that
holds it, and every passage of 2k - s - 1 symbols has at least one. About 2 in k - s + 1 positions are anchors.

A fingerprint lists its anchors in text order, separated by spaces. Each is one hexadecimal number: the position
of the k-mer in symbols, then 8 digits of its hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import let

# The blocks of Thai, Lao, Tibetan, Myanmar and Khmer, and of Japanese and Chinese.
_UNSPACED_SCRIPTS = r"\u0e00-\u109f\u1780-\u17ff\u3000-\u9fff"
# A very long word, such as encoded data, counts as several symbols.
_SYMBOL_PATTERN = rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPTS}]{{1,32}}+|[{_UNSPACED_SCRIPTS}]"
_HASH_BITS = 32
_HASH_MASK = (1 << _HASH_BITS) - 1


def with_fingerprints(
    docs: DataFrame, k: int = 8, s: int = 2, text_col: str = "text"
) -> DataFrame:
    """`docs` with the `anchors` of each whole text and their `fingerprint`, in place of any columns of those names.

    Texts with the same symbols have the same fingerprint, whatever their white space. A text too short to have a
    syncmer is one anchor as a whole; null counts as empty. A k-mer whose smallest inner run is tied counts if the
    tie includes an edge. Rows are independent of each other, and nothing is shuffled.
    """
    anchors = syncmer_anchors(F.col(text_col), k, s)
    return docs.withColumn("anchors", anchors).withColumn(
        "fingerprint", encode_fingerprint(F.col("anchors"))
    )


def syncmer_anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """The closed syncmers of a text, in order. Each is a number: its position times 2^32, plus its hash."""
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and below k")

    def anchor(position, *content):
        return F.shiftleft(position.cast("long"), _HASH_BITS).bitwiseOR(
            F.xxhash64(*content).bitwiseAND(_HASH_MASK)
        )

    def syncmers(inner):
        def is_closed(start):
            hashes = [
                inner[start],
                *[inner[start + step] for step in range(1, k - s + 1)],
            ]
            return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

        def anchor_at(start):
            return anchor(
                start, *[inner[start + step] for step in [*range(0, k - s, s), k - s]]
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(inner) - k), is_closed)
        return F.when(F.size(inner) >= k, F.transform(starts, anchor_at))

    def anchors(symbols):
        def inner_hash(symbol, start):
            return F.xxhash64(
                symbol, *[F.get(symbols, start + step) for step in range(1, s)]
            )

        found = let(F.transform(symbols, inner_hash), syncmers)
        return let(
            found,
            lambda found: F.when(F.size(found) > 0, found).otherwise(
                F.array(anchor(F.lit(0), symbols))
            ),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SYMBOL_PATTERN), 0),
        anchors,
    )


def encode_fingerprint(anchors: Column) -> Column:
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def decode_fingerprint(fingerprint: Column) -> Column:
    """Reads a stored fingerprint back, for `likeness` and `matching_positions`."""
    return F.transform(
        F.split(fingerprint, " "), lambda anchor: F.conv(anchor, 16, 10).cast("long")
    )


def jaccard_similarity(anchors: Column, other_anchors: Column) -> Column:
    """The Jaccard similarity of two texts' syncmers, wherever they stand: 0 if none is shared, 1 if all are."""

    def jaccard(sets):
        n_both = F.size(sets[0]) + F.size(sets[1])
        return let(
            F.size(F.array_intersect(sets[0], sets[1])),
            lambda n_shared: n_shared / (n_both - n_shared),
        )

    return let(
        F.array(
            F.array_distinct(_hashes(anchors)), F.array_distinct(_hashes(other_anchors))
        ),
        jaccard,
    )


def matching_positions(anchors: Column, other_anchors: Column) -> Column:
    """For each shared syncmer, its first `position` in one text and its first `other_position` in the other.

    The matches are in the order of `position`. Those of one shared passage all differ by the same amount.
    """

    def tagged(side, of):
        return F.transform(
            of,
            lambda anchor: F.struct(
                anchor.bitwiseAND(_HASH_MASK).alias("hash"),
                F.lit(side).alias("side"),
                # Negated on the first side, so that the first positions of both sides sort next to each other.
                (side * F.shiftright(anchor, _HASH_BITS)).alias("at"),
            ),
        )

    def neighbours(merged):
        def match(one, place):
            other = F.get(merged, place + 1)
            pair = F.struct(
                (-one["at"]).alias("position"), other["at"].alias("other_position")
            )
            return F.when(
                (one["hash"] == other["hash"]) & (one["side"] != other["side"]), pair
            )

        return F.sort_array(F.array_compact(F.transform(merged, match)))

    return let(
        F.sort_array(F.concat(tagged(-1, anchors), tagged(1, other_anchors))),
        neighbours,
    )


def _hashes(anchors: Column) -> Column:
    return F.transform(anchors, lambda anchor: anchor.bitwiseAND(_HASH_MASK))
