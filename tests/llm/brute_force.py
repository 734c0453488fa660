"""Brute-force reference implementations of the operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import tiktoken

from hearthlake.llm.byte_bpe import SPLIT_PATTERN


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def top_k(vectors, is_query, k, scale):
    """Return each query's top k matches as (query id, rank, id, score), given (id, vector) pairs."""
    quantized = {
        vector_id: [math.floor(scale * x) for x in vector]
        for vector_id, vector in vectors
        if vector_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in filter(is_query, quantized):
        scores = {
            other_id: sum(
                a * b for a, b in zip(quantized[query_id], quantized[other_id])
            )
            for other_id in quantized.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda other_id: (-scores[other_id], other_id))[:k]
        rows += [
            (query_id, rank, other_id, scores[other_id])
            for rank, other_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def secrets(text, rules):
    findings = [
        {
            "kind": rule.kind,
            "start": match.start(),
            "end": match.end(),
            "secret": match[rule.group],
        }
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(findings, key=lambda finding: finding["start"])


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicate_components(texts, shingle_size, threshold):
    """Map each id to the minimum id in its connected component, comparing all pairs of texts that share a shingle."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    threshold = Fraction(str(threshold))

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap * threshold.denominator >= threshold.numerator * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in shingle_sets}


def repeated_passages(texts, window_size):
    """Remove passages seen in earlier documents and return the removed spans and remaining bytes for each id."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        windows = [
            content[offset : offset + window_size]
            for offset in range(len(content) - window_size + 1)
        ]
        removal_mask = bytearray(len(content))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
    return results


def build_bpe_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
