"""Brute-force reference implementations of the operators in pure Python, and a small edge-case corpus."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from statistics import fmean

import xxhash

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate `num_words` random words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def make_edge_case_texts() -> dict[int, str | None]:
    base = generate_text("base", 400)
    passage = generate_text("passage", 70)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "One",
            "two WORDS",
            "12 345 !!!",
            "日本語のテキスト ÉCOLE İi ǅ é ́ 🙂\x00",
        ),
        *(
            "a" * 900,
            "la " * 400,
            (generate_text("line", 23) + "\n") * 9,
            "x <|endoftext|> y <|ENDOFTEXT|> z",
        ),
        *(
            base,
            base,
            base.upper(),
            replace_words(base, 7),
            replace_words(base, 90, 300),
            base[500:1500],
        ),
        *(
            f"{generate_text(n, 5 * n)} {passage} {generate_text(-n, 30)}"
            for n in range(8)
        ),
        *(generate_text(("clean", n), 40 + 30 * n) for n in range(8)),
        f"{generate_text('long', 30_000)} {base[:700]}",
    ]
    return {7 * i - 20: text for i, text in enumerate(texts)} | {2**62: passage}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sliding_windows(items: list | bytes, size: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def compute_benchmark_overlap(texts: dict, items: list[tuple]) -> dict[int, tuple]:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in (
            sliding_windows(words(text), min(len(words(text)), 10))
            if words(text)
            else ()
        ):
            item_ids_by_window[window].add("" if item_id is None else str(item_id))
    result = {}
    for doc_id, text in texts.items():
        tokens, hits, item_ids = words(text), set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(sliding_windows(tokens, size)):
                if window in item_ids_by_window:
                    hits.update(range(start, start + size))
                    item_ids |= item_ids_by_window[window]
        result[doc_id] = (
            len(tokens),
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(item_ids))),
            bool(hits),
        )
    return result


def find_verbatim_repeats(texts: dict, length: int = 200) -> dict[int, tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        hash(window)
        for text in encoded.values()
        for window in sliding_windows(text, length)
    )
    result = {}
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, length)):
            if window_counts[hash(window)] > 1:
                removal_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(text),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            sha256(deduplicated),
        )
    return result


def find_maximal_repeats(
    texts: dict[int, str], length: int
) -> set[tuple[int, frozenset]]:
    locations_by_substring = defaultdict(set)
    for doc_id, text in texts.items():
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= length:
                locations_by_substring[text[start:end]].add((doc_id, start))

    def is_diverse(locations: set, offset: int) -> bool:
        contexts = {
            texts[d][pos + offset] if 0 <= pos + offset < len(texts[d]) else (d, pos)
            for d, pos in locations
        }
        return len(contexts) > 1

    return {
        (len(substring), frozenset(locations))
        for substring, locations in locations_by_substring.items()
        if is_diverse(locations, -1) and is_diverse(locations, len(substring))
    }


def passages(texts: dict, size: int = 50) -> dict[tuple[int, int], frozenset]:
    """Return each passage's set of five-word shingle hashes, keyed and ordered by (doc_id, start)."""
    shingles = {
        doc_id: list(map(hash, sliding_windows(words(texts[doc_id]), 5)))
        for doc_id in sorted(texts)
    }
    return {
        (d, pos): frozenset(window)
        for d, hashes in shingles.items()
        for pos, window in enumerate(sliding_windows(hashes, size - 4))
    }


def jaccard(one: frozenset, other: frozenset) -> float:
    return len(one & other) / len(one | other)


def find_copied_words(texts: dict) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in a 50-word passage that is a near-duplicate of an earlier one.

    Uses prefix filtering: a match shares at least 4/5 of a passage's n shingles, so at least one of any n // 5 + 1.
    """
    counts = Counter(
        hash(shingle)
        for text in texts.values()
        for shingle in sliding_windows(words(text), 5)
    )
    inverted_index, copied = defaultdict(dict), set()
    for doc_id in sorted(texts):
        for (_, start), shingles in passages({doc_id: texts[doc_id]}).items():
            prefix = sorted(shingles, key=counts.get)[: len(shingles) // 5 + 1]
            candidates = (
                pair
                for shingle in prefix
                if counts[shingle] > 1
                for pair in inverted_index[shingle].items()
            )
            if any(
                location <= (doc_id, start - 50) and jaccard(shingles, other) >= 0.8
                for other, location in candidates
            ):
                copied.update((doc_id, start + offset) for offset in range(50))
            for shingle in shingles if counts[prefix[-1]] > 1 else ():
                inverted_index[shingle].setdefault(shingles, (doc_id, start))
    return copied


def find_pii_spans(text: str | None) -> list[str]:
    def is_valid_match(pii_type: str, match: str) -> bool:
        digits = [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(pii_type, match[0])
    ]


def compute_simhash(text: str | None) -> int:
    tokens = words(text, r"[^\x20\x09-\x0D]+")
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in sliding_windows(tokens, min(len(tokens), 4))
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for doc_id, other in fingerprints.items():
                if (
                    doc_id not in component_ids
                    and ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[doc_id] = root
                    stack.append(doc_id)
    return component_ids


def get_failed_filters(texts: dict) -> dict[int, set[str]]:
    seen, failed = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id] or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        failure_flags = (
            len(tokens) < 200,
            100 * len(set(tokens)) < 50 * len(tokens),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            text in seen,
        )
        failed[doc_id] = {
            name for name, has_failed in zip("ABCDE", failure_flags) if has_failed
        }
        seen.add(text)
    return failed


def compute_filter_steps(
    failed: dict[int, set], filter_names: str, *labelled_id_sets: set[int]
) -> list[tuple]:
    """Apply the filters sequentially in every possible order and return per-step statistics."""
    rows, shapley = [], Counter()
    for order in permutations(filter_names):
        remaining = set(failed)
        for step, name in enumerate(order, 1):
            failing = {doc_id for doc_id in failed if name in failed[doc_id]}
            removed, remaining = remaining & failing, remaining - failing
            shapley[name] += len(removed)
            counts = (
                len(remaining),
                len(removed),
                len(failing - removed),
                sum(names == {name} for names in failed.values()),
            )
            rows.append(
                (
                    "".join(order),
                    step,
                    *counts,
                    *(len(removed & ids) for ids in labelled_id_sets),
                )
            )
    return [(*row, shapley[row[0][row[1] - 1]]) for row in rows]


def compute_source_divergences(
    docs: list[dict], min_doc_freq: int = 30, top_terms: int = 50
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = []
    for doc in docs:
        terms = words(doc["text"], r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[doc["lang"] or ""][doc["source"] or ""].update(terms)
        doc_freqs[doc["lang"] or ""].update(set(terms))
    for lang, source_counts in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_doc_freq
        ]

        def compute_costs(term_counts: Counter) -> dict[str, int]:
            smoothed_total = sum(term_counts[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (term_counts[term] + 5) // smoothed_total
                for term in vocabulary
            }

        baseline, source_costs = compute_costs(
            sum(source_counts.values(), Counter())
        ), {
            name: compute_costs(term_counts)
            for name, term_counts in source_counts.items()
        }
        for source, costs in source_costs.items():
            other_sources = source_costs.keys() - {source}
            distances = {
                other: sum(
                    abs(costs[term] - source_costs[other][term]) for term in vocabulary
                )
                for other in other_sources
            }
            terms = {
                term: costs[term] - baseline[term]
                for term in vocabulary
                if source_counts[source][term] and costs[term] > baseline[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                rows += [
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return rows


def compute_language_shares(
    labelled: list[tuple[str, str]], texts: list[str], least_rate: float
) -> list[dict[str, float]]:
    """Return, for each text, the fraction of its n-grams that are typical of each language."""

    def extract_ngrams(text: str) -> list[bytes]:
        padded = " ".join(
            ["", *re.findall(r"[^\x00-\x60\x7B-\x7F]+", text.lower()), ""]
        ).encode()
        return sliding_windows(padded, 3) + sliding_windows(padded, 5)

    counts_by_lang = {lang: Counter(extract_ngrams(text)) for text, lang in labelled}
    rates = {
        lang: {ngram: count / counts.total() for ngram, count in counts.items()}
        for lang, counts in counts_by_lang.items()
    }

    def is_typical(ngram: bytes, lang: str) -> bool:
        return rates[lang].get(ngram, 0) >= max(
            least_rate, *(lang_rates.get(ngram, 0) / 4 for lang_rates in rates.values())
        )

    return [
        {
            lang: fmean(is_typical(ngram, lang) for ngram in extract_ngrams(text))
            for lang in rates
        }
        for text in texts
    ]


def pack_cost_balanced(lengths: list[int], capacity: int, parity: float) -> list[tuple]:
    """Pack chunks into cost-balanced sequences, scanning every sequence for each chunk."""
    pending = [(-length, chunk_id, 0) for chunk_id, length in enumerate(lengths)]
    placements = []
    sequences = [
        [0.0, sequence_id, 0] for sequence_id in range(-(-sum(lengths) // capacity))
    ]
    while pending:
        neg_length, chunk_id, chunk_offset = pending.pop(pending.index(min(pending)))
        candidates = [
            sequence for sequence in sequences if sequence[2] - neg_length <= capacity
        ]
        target = (
            min(candidates)
            if candidates
            else min(sequences, key=lambda sequence: (sequence[2], *sequence))
        )
        length = min(-neg_length, capacity - target[2])
        pending += [(neg_length + length, chunk_id, chunk_offset + length)] * (
            length < -neg_length
        )
        placements.append((chunk_id, chunk_offset, length, *target[1:]))
        target[0] += length + length * length / parity
        target[2] += length
    return placements


def slot(index: int, count: int, key: str) -> int:
    """Permute `index` with a six-round SplitMix64 Feistel network, cycle-walking until the result is below `count`."""
    radix = 2
    digest = hashlib.blake2b(key.encode(), digest_size=48).digest()
    while radix * radix < count:
        radix *= 2
    left, right = divmod(index, radix)
    for offset in range(0, 48, 8):
        mixed = (
            (right ^ int.from_bytes(digest[offset : offset + 8], "little"))
            + 0x9E3779B97F4A7C15
        ) % 2**64
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
        left, right = right, left ^ (mixed ^ mixed >> 31) % radix
    return (
        left * radix + right
        if left * radix + right < count
        else slot(left * radix + right, count, key)
    )
