"""Plain versions of what the corpus operators compute, for small inputs."""

import hashlib
import re

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def span_text(kinds, text, order):
    found = [(m.start(), order.index(kind), m.end(), kind) for kind, matches in kinds.items() for m in matches]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def luhn(digits):
    total = 0
    for n, d in enumerate(map(int, reversed(digits))):
        total += d if n % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def personal_spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return {
        "email": list(re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)),
        "ip": [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(x) <= 255 for x in m.group().split("."))],
        "card": [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 14 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15],
    }


def secret_spans(text):
    text = text or ""
    assign = (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
              r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    return {
        "assign": [m for m in re.finditer(assign, text) if len(m.group(2)) >= 6],
        "access": [m for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m.group()) >= 20],
        "hex": [m for m in re.finditer(r"[0-9a-f]+", text) if len(m.group()) >= 24],
    }


def quality(text):
    found = words(text)
    runs = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def fingerprint(text):
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return 0
    runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest id reachable over links, for {id: fingerprint}."""
    found = {x: x for x in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= radius and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found
