"""SHA-256 of many messages at once, from states that can be stored and resumed.

A state is the eight words that the hash holds after whole blocks of 64 bytes.
Python's hashlib keeps it inside a process; here it is 32 plain bytes, so a table can
hold it and any task can go on from it.
"""

from __future__ import annotations

import numpy as np

CHUNK = 4096   # messages handled together, so that their words stay in the processor's cache


def root_fraction(prime: int, degree: int) -> int:
    """The first 32 bits of the fraction of a prime's square or cube root."""
    wanted, low, high = prime << (32 * degree), 0, prime << 32
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**degree <= wanted else (low, middle - 1)
    return low & 0xFFFFFFFF


PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, int(n**0.5) + 1))]
ROUND_KEYS = np.array([root_fraction(p, 3) for p in PRIMES], np.uint32)
START = np.array([root_fraction(p, 2) for p in PRIMES[:8]], np.uint32)


def turned(x: np.ndarray, *bits: int) -> np.ndarray:
    """The exclusive or of x rotated right by each number of bits."""
    out = (x >> bits[0]) | (x << (32 - bits[0]))
    for b in bits[1:]:
        out ^= (x >> b) | (x << (32 - b))
    return out


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n, 8) after one more block (n, 16) each."""
    out = np.empty_like(states)
    for at in range(0, len(states), CHUNK):
        before = np.ascontiguousarray(states[at:at + CHUNK].T)
        w = list(np.ascontiguousarray(blocks[at:at + CHUNK].T))
        for t in range(16, 64):
            w.append(w[t - 16] + (turned(w[t - 15], 7, 18) ^ (w[t - 15] >> 3)) + w[t - 7] + (turned(w[t - 2], 17, 19) ^ (w[t - 2] >> 10)))
        a, b, c, d, e, f, g, h = before
        for key, word in zip(ROUND_KEYS, w):
            one = h + turned(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + key + word
            two = turned(a, 2, 13, 22) + ((a & b) | (c & (a | b)))
            a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
        out[at:at + CHUNK] = (before + np.stack([a, b, c, d, e, f, g, h])).T
    return out


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests (n, 8) of messages of so many whole blocks."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0], last[:, 15] = 1 << 31, np.asarray(blocks) * 512
    return absorb(states, last)


HEX_PAIRS = np.frombuffer(bytes(range(256)).hex().encode(), np.uint16)


def hex_blocks(digests: np.ndarray) -> np.ndarray:
    """Digests (n, 8) as hex text: exactly one block (n, 16) each."""
    return HEX_PAIRS[digests.astype(">u4").view(np.uint8)].view(">u4").astype(np.uint32)
