"""Plain Python statements of what the text operators return, for comparison."""

import hashlib
import re

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return WORD.findall(lower(text))


PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def license_names(text):
    """n_words, n_base, first_word, last_word, base_labels."""
    ws = words(text)
    at = [(i, k) for k, p in PHRASES.items() for i in range(len(ws)) if ws[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return len(ws), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({k for _, k in at}))


def contamination(docs, items, width=10):
    """For each text: n_words, n_hit, items."""
    windows = {}
    for item, text in items:
        ws = words(text)
        n = min(width, len(ws))
        for i in range(len(ws) - n + 1 if ws else 0):
            windows.setdefault(tuple(ws[i : i + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for text in docs:
        ws, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(ws) - n + 1):
                if (w := tuple(ws[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out.append((len(ws), len(hit), sorted(found)))
    return out


def fingerprint(text, width=4):
    ws = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not ws:
        return 0
    shingles = [" ".join(ws[i : i + width]) for i in range(max(1, len(ws) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_components(prints, radius=4):
    """prints: (id, fingerprint) pairs; the smallest reachable id of each, in order."""
    distinct = sorted({p for _, p in prints})
    parent = {p: p for p in distinct}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if (a ^ b).bit_count() <= radius:
                parent[top(a)] = top(b)
    smallest = {}
    for i, p in prints:
        smallest[top(p)] = min(i, smallest.get(top(p), i))
    return [smallest[top(p)] for _, p in prints]


ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(text):
    """n_assign, n_access, n_hex, base_sha256."""
    text = text or ""
    kinds = [
        [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
        [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    names = ("assign", "access", "hex")
    listed = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(sum(kinds, [])))
    return *map(len, kinds), hashlib.sha256(listed.encode()).hexdigest()
