"""Results worked out plainly from the definitions, on rows held in memory."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def near_duplicates(docs: dict, words: int, percent: int = 80) -> dict:
    """{doc_id: (n_shingles, component_id, kept)} from all pairs."""
    sets = {}
    for d, text in docs.items():
        w = words_of(text, lower=True)
        sets[d] = ({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words
                   else {tuple(w)} if w else set())
    root = {d: d for d in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    holders: dict = {}
    for d in sorted(docs):
        shared: dict = {}
        for s in sets[d]:
            for other in holders.setdefault(s, []):
                shared[other] = shared.get(other, 0) + 1
            holders[s].append(d)
        for other, n in shared.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[other]) - n):
                a, b = sorted((find(d), find(other)))
                root[b] = a
    return {d: (len(sets[d]), find(d), find(d) == d) for d in docs}


def without_repeats(docs: dict, window: int = 13) -> dict:
    """{doc_id: (n_words, n_removed, kept_sha256)}."""
    first, split = {}, {d: words_of(t) for d, t in docs.items()}
    for d in sorted(docs):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i:i + window]), d)
    out = {}
    for d, w in split.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = len(w), len(gone), hashlib.sha256(kept).hexdigest()
    return out


ASSIGN = (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")


def secrets(text: str | None) -> tuple[int, int, int, str]:
    """(n_assign, n_access, n_hex, base_sha256)."""
    text = text or ""
    kinds = [
        [m.span() for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6],
        [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
    spans = sorted((a, i, b) for i, k in enumerate(kinds) for a, b in k)
    line = ",".join(f"{('assign', 'access', 'hex')[i]}:{a}:{b}" for a, i, b in spans)
    return *(len(k) for k in kinds), hashlib.sha256(line.encode()).hexdigest()


def archive_records(pages: list[tuple]) -> dict:
    """{page_id: (bytes, digest, type, refers_to)} of (page_id, url, html) rows."""
    body = {p: (h or "").encode() for p, _, h in pages}
    last: dict = {}
    for p in sorted(body):
        last[body[p]] = p
    out = {}
    for p, b in body.items():
        again = len(b) >= 1000 and last[b] != p
        out[p] = (len(b), hashlib.sha1(b).hexdigest(), "revisit" if again else "response",
                  last[b] if again else None)
    return out


def url_rule(url: str | None) -> tuple[str, str, str | None]:
    """(host, path, rule)."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not m:
        return "", "", None
    host = m[1].translate({c: c + 32 for c in range(65, 91)})
    fits = [r for r in ("net/", "example.net/en/", "example.com/de/", "org/fr/")
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and m[2].startswith(r[r.index("/"):])]
    return host, m[2], max(fits, key=len, default=None)


def nearest(vectors: dict, queries: list, k: int) -> dict:
    """{query_id: [(vec_id, score), ...]} by comparing with every usable vector."""
    good = {i: np.array(v, float) for i, v in vectors.items()
            if v is not None and len(v) and None not in v and np.isfinite(np.array(v, float)).all()
            and np.any(np.array(v, float))}
    ids = np.array(sorted(good))
    table = np.stack([good[i] for i in ids])
    out = {}
    for q in queries:
        if q in good:
            scores = (table * good[q]).sum(axis=1)
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
            out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def targets(sizes: dict, most: float = 3) -> dict:
    """{source: target} with weights 1, 2, 3, repeating; the excess of capped sources is shared again
    until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped: set = set()
    while True:
        free = [s for s in names if s not in capped]
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        level = rest / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= above


def encoded(docs: dict, tokenizer) -> dict:
    """{doc_id: (start, n_tokens, ids_crc32)}."""
    out, start = {}, 0
    for d in sorted(docs):
        ids = tokenizer.encode(docs[d] or "", add_special_tokens=False).ids + [0]
        out[d] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    return out
