"""Brute-force reference implementations of the operators, on in-memory lists of rows."""

import hashlib
import math
import re
from collections import defaultdict
from functools import reduce
from itertools import combinations
from operator import add, mul
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer

from blendbook.llm.jobs import BYTE_VOCABULARY
from blendbook.llm.tokens import tokenizer_file
from tests.llm.support import ascii_lower, normalize_rows, split_words


def exact_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


def kept_lines(rows, select_owner=max) -> list[tuple]:
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in normalize_rows(rows):
        for line in text.split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owners = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, text in normalize_rows(rows):
        lines = text.split("\n")
        retained_lines = [
            line for line in lines if owners.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sorted(results)


def remove_duplicate_windows(rows, min_length=50) -> list[tuple]:
    texts = sorted((doc_id, text.encode()) for doc_id, text in normalize_rows(rows))
    first_doc_by_window = {}
    results = []
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + min_length], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            (start, stop - start)
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sorted(results)


def maximal_repeats(rows, min_length=50) -> list[tuple]:
    """Find maximal repeats by extending each left-maximal pair of equal windows to its longest common prefix."""
    windows, repeats = defaultdict(list), set()
    for doc_id, text in sorted(
        (doc_id, text.encode()) for doc_id, text in normalize_rows(rows)
    ):
        for start in range(len(text) - min_length + 1):
            windows[text[start : start + min_length]].append((doc_id, start, text))
    for occurrences in windows.values():
        for (_, i, text_a), (_, j, text_b) in combinations(occurrences, 2):
            if not (i and j) or text_a[i - 1] != text_b[j - 1]:
                repeats.add(commonprefix([text_a[i:], text_b[j:]]))
    return sorted(
        (
            len(repeat),
            [
                (doc_id, pos)
                for doc_id, pos, text in windows[repeat[:min_length]]
                if text.startswith(repeat, pos)
            ],
        )
        for repeat in repeats
    )


def near_duplicate_components(rows, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in normalize_rows(rows):
        words = split_words(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right)):
            min_label, max_label = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def top_k_neighbours(rows, query_ids, k: int) -> list[tuple]:
    vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    results = []
    for query_id in sorted(vectors.keys() & query_ids):
        query = vectors[query_id]
        candidates = (
            (reduce(add, map(mul, query, vectors[vec_id])), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        top_k = sorted(candidates, key=lambda match: (-match[0], match[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def token_store_rows(rows, end_id: int = 2) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    offset = 0
    results = []
    for doc_id, text in sorted(normalize_rows(rows)):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        results.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return results
