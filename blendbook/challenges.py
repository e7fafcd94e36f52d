"""Challenge definitions, loaded from TOML and validated before any job uses them."""

import re
import tomllib
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from importlib import resources
from typing import Self

CHALLENGES_FILE = "challenges.toml"
METRICS_BY_KIND = {"binary": ("log_loss", "auc"), "count": ("MAPE",)}
# A challenge's name is also its bucket name and the prefix of its workflow names.
CHALLENGE_NAME_PATTERN = re.compile(r"(?!platform$)[a-z][a-z0-9_-]*")
MAX_POOL = 10**9


@dataclass(frozen=True)
class Challenge:
    name: str
    kind: str
    metric: str
    pool: Decimal | int = 0

    def __post_init__(self):
        if not CHALLENGE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a challenge.")
        if self.metric not in METRICS_BY_KIND.get(self.kind, ()):
            raise ValueError(
                f"Challenge {self.name} needs a kind and a metric of that kind from {METRICS_BY_KIND}."
            )
        is_number = type(self.pool) in (int, Decimal) and Decimal(self.pool).is_finite()
        if not (
            is_number and 0 <= self.pool < MAX_POOL and self.pool == round(self.pool, 2)
        ):
            raise ValueError(
                f"The pool of challenge {self.name} must be an amount of money, not {self.pool!r}."
            )


class Challenges:
    """Registry of challenges by name, with a list of names for each kind."""

    def __init__(self, challenges: Iterable[Challenge]):
        self._by_name = {challenge.name: challenge for challenge in challenges}
        self.names = list(self._by_name)
        self.binary = [name for name in self.names if self[name].kind == "binary"]
        self.counting = [name for name in self.names if self[name].kind == "count"]
        if not self.names:
            raise ValueError("There must be at least one challenge.")

    @classmethod
    def parse(cls, text: str) -> Self:
        sections = tomllib.loads(text, parse_float=Decimal)
        for name, section in sections.items():
            if not (
                isinstance(section, dict)
                and {"kind", "metric"} <= section.keys() <= {"kind", "metric", "pool"}
            ):
                raise ValueError(
                    f"Challenge {name} must have a kind and a metric, may have a pool, and nothing else."
                )
        return cls(Challenge(name, **section) for name, section in sections.items())

    @classmethod
    def standard(cls) -> Self:
        return cls.parse(
            resources.files(__package__).joinpath(CHALLENGES_FILE).read_text()
        )

    def __getitem__(self, name: str) -> Challenge:
        if name not in self._by_name:
            raise ValueError(
                f"Unknown challenge {name!r}; choose from {list(self._by_name)}."
            )
        return self._by_name[name]

    def with_rounds(self, name: str) -> Challenge:
        if self[name].kind != "binary":
            raise ValueError(
                f"Challenge {name} has no rounds; choose from {self.binary}."
            )
        return self[name]
