"""DuckDB statements stating what several jobs return, used to test them.

Each ``<name>.sql`` file computes the result of the job of the same name over
the stored tables registered as views under their table names. ``{silver}``
stands for the silver-tick statement and ``{gold}`` for the daily metrics. The run time is the replay time (the UTC
midnight after the newest tick), as the jobs derive it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    if "{gold}" in text:
        text = text.replace("{gold}", load("silver_to_gold"))
    if "{silver}" in text:
        text = text.replace("{silver}", load("bronze_to_silver"))
    return text
