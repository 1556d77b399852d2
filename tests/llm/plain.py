"""Brute-force reference implementations of the operators, in pure Python over {doc_id: text}."""

import re
from collections import Counter, defaultdict

type Texts = dict[int, str | None]

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD_PATTERN.findall(lower(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def duplicate_groups(
    texts: Texts, width: int, threshold_pct: int = 80
) -> dict[int, tuple]:
    """Return (n_shingles, component_id, kept) per document, using exact Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for s in doc_shingles for other_id in inverted_index[s]
        ).items():
            is_similar = 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            )
            if is_similar and other_id not in components[doc_id]:
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc: (len(shingle_sets[doc]), min(components[doc]), doc == min(components[doc]))
        for doc in shingle_sets
    }


def remove_repeated_spans(texts: Texts, width: int) -> dict[int, tuple]:
    """Return (n_words, n_removed, remaining text) per document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = WORD_PATTERN.findall(texts[doc_id] or "")
        ngrams = windows(words, width)
        removed = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(width)
        }
        clean_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[doc_id] = (len(words), len(removed), clean_text)
        seen.update(ngrams)
    return result


def compute_quality_stats(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def compute_contamination(
    texts: Texts, benchmark_items: list[tuple], width: int
) -> dict[int, tuple]:
    """Return (n_words, n_hit, matched item IDs as sorted strings) per document."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := ALPHANUMERIC_WORD_PATTERN.findall(lower(text)):
            for ngram in windows(words, min(width, len(words))):
                ngram_index[ngram].add(item_id)
    lengths, result = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = ALPHANUMERIC_WORD_PATTERN.findall(lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= ngram_index[ngram]
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Scan the full text with each secret pattern and return (kind, start, end) spans."""
    text = text or ""
    spans = [
        *(
            ("assign", *m.span())
            for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text)),
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_url(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return (host, path, rule, verdict) using the most specific matching rule."""
    _, separator, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = lower(host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if separator
        and f".{host}".endswith(f".{domain}")
        and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict
