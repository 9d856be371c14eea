"""Plain definitions of what the operators compute, one document at a time."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def nulls_last(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def text_statistics(text: str | None) -> tuple:
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(own[at : at + 8]) for at in range(len(own) - 7)]
    seen = Counter(windows)
    repeated = len(
        {
            at + step
            for at, window in enumerate(windows)
            if seen[window] > 1
            for step in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(own) < 20 or 100 * repeated > 30 * len(own)
    return (
        len(own),
        sum(map(len, own)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def exact_duplicates(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(docs, key=lambda doc: nulls_last(doc[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (i, ids[0], len(ids), at == 0, sha256(text))
        for text, ids in groups.items()
        for at, i in enumerate(ids)
    ]


def near_duplicates(docs: list[tuple], percent: int) -> list[tuple]:
    sets, holders = [], defaultdict(list)
    for place, (_, text) in enumerate(docs):
        own = lowercase_words(text)
        sets.append(
            {tuple(own[at : at + 5]) for at in range(max(len(own) - 4, bool(own)))}
        )
        for shingle in sets[-1]:
            holders[shingle].append(place)
    groups = [{place} for place in range(len(docs))]
    for (left, right), shared in Counter(
        pair for own in holders.values() for pair in combinations(own, 2)
    ).items():
        if (
            100 * shared >= percent * (len(sets[left]) + len(sets[right]) - shared)
            and right not in groups[left]
        ):
            for member in (united := groups[left] | groups[right]):
                groups[member] = united
    firsts = [
        min((docs[member][0] for member in group), key=nulls_last) for group in groups
    ]
    return [
        (doc[0], len(own), first, doc[0] == first)
        for doc, own, first in zip(docs, sets, firsts, strict=True)
    ]


def repeated_passages(docs: list[tuple], depth: int = 50) -> list[tuple]:
    earliest, rows = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: nulls_last(doc[0])):
        data, order = (text or "").encode(), nulls_last(doc_id)
        removed = bytearray(len(data))
        for at in range(len(data) - depth + 1):
            if earliest.setdefault(data[at : at + depth], order) < order:
                removed[at : at + depth] = b"x" * depth
        kept = bytes(byte for byte, gone in zip(data, removed, strict=True) if not gone)
        rows.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept),
                len(re.findall(b"x+", removed)),
                sha256(kept),
            )
        )
    return rows


def count_scores(docs: list[tuple]) -> list[tuple]:
    def held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    tokens = [(doc_id, [*lowercase_words(text), None]) for doc_id, text in docs]
    counts = Counter(
        token for doc_id, own in tokens if not held_out(doc_id) for token in own
    )
    total = counts.total()
    mass = total + 0.5 * (len(counts) + 1)

    def score(own):
        return sum(math.log10((counts[token] + 0.5) / mass) for token in own)

    return [
        (
            i,
            held_out(i),
            len(own),
            sum(token in counts for token in own),
            total,
            score(own),
        )
        for i, own in tokens
    ]


def leaf_digest(*values) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(digests: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """The top of a tree over the digests, and each one's proof."""
    proofs, width = [[] for _ in digests], 1
    while len(digests) > 1:
        runs = [digests[at : at + arity] for at in range(0, len(digests), arity)]
        for leaf, proof in enumerate(proofs):
            run, place = divmod(leaf // width, arity)
            proof.append({"before": runs[run][:place], "after": runs[run][place + 1 :]})
        digests, width = [sha256("".join(run)) for run in runs], width * arity
    return digests[0], proofs


def merkle_manifest(docs: list[tuple], arity: int = 8) -> list[tuple]:
    """``doc_id``, leaf, subroot, root and proof in order of rank, for rows of id, source, language, size and text."""
    languages = defaultdict(list)
    for row in sorted(
        docs,
        key=lambda row: (-math.inf if row[0] is None else row[0], leaf_digest(*row)),
    ):
        languages[row[2]].append((row[0], leaf_digest(*row)))
    ordered = [
        languages[name]
        for name in sorted(languages, key=lambda name: (name is not None, name))
    ]
    trees = [merkle_tree([leaf for _, leaf in leaves], arity) for leaves in ordered]
    root, upper = merkle_tree([subroot for subroot, _ in trees] or [""], arity)
    return [
        (*leaf, subroot, root, proof + onward)
        for leaves, (subroot, proofs), onward in zip(ordered, trees, upper)
        for leaf, proof in zip(leaves, proofs, strict=True)
    ]


def periodic_runs(
    letters: list, min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Start, length and period of every run, by trying each period. A stretch keeps the first that fits it."""
    periods, places = {}, defaultdict(list)
    for at, letter in enumerate(letters):
        places[letter].append(at)
    numbers = np.array([places[letter][0] for letter in letters])
    for period in range(1, len(letters) // min_repeats + 1):
        starts, ends = (
            np.flatnonzero(np.diff(np.r_[0, numbers[period:] == numbers[:-period], 0]))
            .reshape(-1, 2)
            .T
        )
        for at in np.flatnonzero(
            ends + period - starts >= max(min_length, min_repeats * period)
        ):
            periods.setdefault(
                (int(starts[at]), int(ends[at] + period - starts[at])), period
            )
    return sorted(
        ((*stretch, period) for stretch, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(letters: list[str], runs: list[tuple]) -> str:
    dropped = {
        at
        for start, length, period in runs
        for at in range(start + period, start + length)
    }
    return " ".join(word for at, word in enumerate(letters) if at not in dropped)


def nearest_neighbours(
    queries: list[tuple], vectors: list[tuple], count: int = 10
) -> list[tuple]:
    """Query, rank, neighbour and distance, for usable rows of id and vector."""
    ids = np.array([row[0] for row in vectors])
    matrix = np.array([row[1] for row in vectors], float)
    found = []
    for query, vector in queries:
        distances = np.sqrt(
            sum((matrix[:, at] - value) ** 2 for at, value in enumerate(vector))
        )
        nearest = sorted(
            zip(
                distances[ids != query].tolist(),
                ids[ids != query].tolist(),
                strict=True,
            )
        )[:count]
        found += [
            (query, rank, other, distance)
            for rank, (distance, other) in enumerate(nearest, 1)
        ]
    return found
