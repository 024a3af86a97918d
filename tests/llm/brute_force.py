"""Plain Python versions of the training-data operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def components(ids, links):
    least = {i: i for i in ids}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        least[b] = a
    return {i: top(i) for i in ids}


def similar_documents(docs, size, percent):
    """{doc_id: (n_shingles, component)} by comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    ids = sorted(sets)
    where = {}
    for i in ids:
        for s in sets[i]:
            where.setdefault(s, []).append(i)
    shared = Counter((a, b) for v in where.values() for n, a in enumerate(v) for b in v[n + 1:])
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(ids, links)
    return {i: (len(sets[i]), found[i]) for i in ids}


def without_repeated_bytes(docs, size):
    """{doc_id: (n_bytes, n_removed, n_spans, kept)} by the first document of every string."""
    data = {i: (text or "").encode() for i, text in docs}
    first = {}
    for i in sorted(data):
        for k in range(len(data[i]) - size + 1):
            first.setdefault(data[i][k:k + size], i)
    out = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - size + 1):
            if first[text[k:k + size]] < i:
                gone[k:k + size] = b"\1" * size
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def without_repeated_units(docs, unit="line", min_words=5, sentence_bytes=None):
    """{doc_id: text} without the characters of units and sentences that stand earlier."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        units, at = [], 0
        for part in re.split(r"(?<=\n)" if unit == "line" else r"(?<=\n)(?=[^\n])(?<=\n\n)", text):
            units.append((at, at + len(part), min_words, None))
            if sentence_bytes:
                cuts = [0, *(m.end() for m in re.finditer(r"[.!?]\s+", part) if m.end() < len(part)), len(part)]
                units += [(at + a, at + b, 0, sentence_bytes) for a, b in zip(cuts, cuts[1:]) if len(cuts) > 2]
            at += len(part)
        gone = set()
        for start, stop, words, size in sorted(units, key=lambda u: u[0]):
            content = text[start:stop].lower().split()
            if content and len(content) >= words and len(" ".join(content).encode()) >= (size or 0):
                if tuple(content) in seen:
                    gone.update(range(start, stop))
                seen.add(tuple(content))
        out[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    return out


def base_scores(train, docs):
    """{doc_id: (n_tokens, n_known, score)} of a smoothed unigram model."""
    def tokens(text):
        return [*WORD.findall(lower(text or "")), None]

    counts = Counter(t for text in train for t in tokens(text))
    total = sum(counts.values())
    return {i: (len(tokens(text)), sum(t in counts for t in tokens(text)),
                sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens(text))) for i, text in docs}


def collocations(docs, least, top, covered):
    """[(lang, rank, phrase, a, l, r, n, score)] by counting every phrase of every piece."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    found = {}
    phrases = [p for p, a in counts.items() if len(p) > 2 and a >= least]
    inside = {}
    for p in phrases:
        for i in range(1, len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) - 1:
                    part = (p[0], *p[i:j])
                    inside[part] = max(inside.get(part, 0), counts[p])
    for p in phrases:
        a = counts[p]
        if 100 * inside.get(p, 0) < covered * a:
            cuts = []
            for k in range(2, len(p)):
                left, right = counts[p[:k]], counts[(p[0], *p[k:])]
                cuts.append((2000000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return [(lang, n + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in found.items() for n, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]


def repaired_conversation(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, sha256) of [(turn, role, text)].

    Keeps the cheapest edits for every role that can come last, turn by turn.
    """
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))

    def keep(states, last, edits):
        if last not in states or edits[:2] < states[last][:2]:
            states[last] = edits

    def with_inserts(states):
        for _ in range(2):
            for last, (cost, audit, out) in list(states.items()):
                for role in follows[last].replace("s", ""):
                    keep(states, role, (cost + 5, audit + "I", [*out, f"{names[role]}:"]))
        return states

    states, faults = with_inserts({"": (0, "", [])}), []
    for i, (_, role, text) in enumerate(turns):
        core = text.strip(" \t\n\x0b\x0c\r")
        seen = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not core else "duplicate" if seen else "truncated" if core[-1] not in ".!?" else None)
        after = {}
        for last, (cost, audit, out) in states.items():
            keep(after, last, (cost + 2, audit + "D", out))
            if faults[-1] in (None, "truncated"):
                more = 5 if faults[-1] else 0
                for new in follows[last]:
                    if role[:1] == new:
                        keep(after, new, (cost + more, audit + "K", [*out, f"{role}:{text}"]))
                    elif new != "s":
                        keep(after, new, (cost + more + 1, audit + "R", [*out, f"{names[new]}:{text}"]))
        states = with_inserts(after)
    cost, audit, out = min((states[last] for last in ("", "a") if last in states), key=lambda s: s[:2])
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())
