"""Made-up texts with credentials, which teach the secret scan what secrets look like and what only resembles them."""

from __future__ import annotations

import random
import string

_MIXED = string.ascii_letters + string.digits
#: How secrets are introduced: words before the secret, and after it.
SECRETS = [
    ("password is", ""), ("my password is", "please change it"), ("passphrase", ""), ("the passphrase :", ""), ("secret key", "keep it safe"),
    ("Authorization: Bearer", ""), ("access key", ""), ("api key", "for the service"), ("log in with password", "and user admin"),
    ("credential", ""), ("client secret ->", ""), ("the token", "expires soon"), ("private key", ""), ("pwd", ""), ("auth key is", ""),
]
#: Things that look random but are no secrets.
HARMLESS = ["order", "see", "write to", "call", "card number", "version", "on", "account", "file", "commit by", "the", "and", "item", "visit"]


def secret(r: random.Random) -> str:
    """A random string as passwords and keys have."""
    marks = r.choice(["", "", "_-", "+/", "!$%"])
    return "".join(r.choices(_MIXED + marks, k=r.choice([12, 16, 20, 24, 32, 40]))) + r.choice(["", "", "=", "=="])


def harmless(r: random.Random) -> str:
    """A number, address or name with digits."""
    digits = "".join(r.choices(string.digits, k=r.choice([4, 8, 12, 16])))
    name = "".join(r.choices(string.ascii_lowercase, k=6))
    return r.choice([digits, f"{name}.{digits[:2]}@mail{digits[0]}.example.com", f"https://{name}.example.org/{name}/{digits}",
                     f"+{digits[:2]}-{digits[:4]}-{digits}", f"v{digits[0]}.{digits[1]}.{digits[2]}", f"{name}_{digits[:3]}.txt",
                     f"{digits[:4]}-{digits[:2]}-{digits[2:4]}", f"{name.upper()}-{digits}", name.title() * 3, f"DE{digits}"])


def example(r: random.Random, fillers: list[str]) -> tuple[list[str], list[int]]:
    """Words with tags (0 outside, 1 first word of a secret, 2 later word)."""
    words, tags = r.choices(fillers, k=r.randint(3, 12)), []
    if r.random() < 0.5:
        before, after = r.choice(SECRETS)
        words += before.split()
        tags = [0] * len(words) + [1]
        words.append(secret(r))
        if r.random() < 0.15:  # keys that are broken over lines
            words += [secret(r) for _ in range(2)]
            tags += [2, 2]
        words += after.split()
    else:
        words += [*r.choice(HARMLESS).split(), harmless(r)]
    words += r.choices(fillers, k=r.randint(3, 12))
    return words, tags + [0] * (len(words) - len(tags))
