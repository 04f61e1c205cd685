"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def mark_repeated_windows(sequences: list, length: int) -> list[list[bool]]:
    """Return a mask per sequence marking positions covered by a window that occurs more than once."""
    windows = [
        [seq[i : i + length] for i in range(len(seq) - length + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(seq) for seq in sequences]
    for mask, seq_windows in zip(masks, windows):
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + length] = [True] * length
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for marked, run in groupby(range(len(mask)), mask.__getitem__)
        if marked
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def shingles(text: str | None, width: int) -> set:
    words = tuple(split_words(lower_ascii(text)))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(
    rows: list[dict], width: int, threshold: str
) -> list[dict]:
    sets = [shingles(row["text"], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [
        {rows[member]["doc_id"] for member in component} - {None}
        for component in components
    ]
    return [
        row
        | {"n_shingles": len(shingle_set), "component_id": min(doc_ids, default=None)}
        for row, shingle_set, doc_ids in zip(rows, sets, member_ids)
    ]


def similarity_join(
    rows: list[dict], width: int, threshold: str
) -> tuple[list[dict], list[dict]]:
    """Return the rows with their class IDs and link counts, and the links between classes."""

    def is_similar(a: frozenset, b: frozenset) -> bool:
        return bool(overlap := len(a & b)) and overlap >= min_similarity * (
            len(a) + len(b) - overlap
        )

    min_similarity = Fraction(threshold)
    sets = [frozenset(shingles(row["text"], width)) for row in rows]
    ids_by_set = {
        s: {row["doc_id"] for row, row_set in zip(rows, sets) if row_set == s}
        for s in sets
    }
    class_ids = {
        s: min(doc_ids - {None}, default=None) for s, doc_ids in ids_by_set.items() if s
    }
    members = [
        row
        | {
            "n_shingles": len(row_set),
            "class_id": class_ids.get(row_set, row["doc_id"]),
        }
        | {"n_links": sum(is_similar(row_set, other) for other in sets) - bool(row_set)}
        for row, row_set in zip(rows, sets)
    ]
    sorted_sets = sorted(
        class_ids, key=lambda s: (class_ids[s] is not None, class_ids[s] or 0)
    )
    links = [
        {"class_a": class_ids[a], "class_b": class_ids[b]}
        | {"overlap": len(a & b), "similarity": len(a & b) / len(a | b)}
        for a, b in combinations(sorted_sets, 2)
        if is_similar(a, b)
    ]
    return members, links


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def compute_text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = sum(mark_repeated_windows([tuple(words)], 8)[0])
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match on the columns of ``expected``, ignoring row order."""
    columns = list(expected[0])
    left, right = (
        Counter(repr([row[name] for name in columns]) for row in rows)
        for rows in (actual, expected)
    )
    assert (
        [row[:400] for row in left - right] == [row[:400] for row in right - left] == []
    )
