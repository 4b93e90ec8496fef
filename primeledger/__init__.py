"""primeledger: score, link and rank careers observed over many seasons, on Spark.

The library turns append-only landing logs of per-season player statistics from two
sources into current tables, links identities across the sources with a
Fellegi-Sunter match model, standardises metrics within each season and across
all history, rolls each career's prime seasons into a profile and ranks the
profiles under any weighting. Every step is a DataFrame transformation; the
modules are:

- ``sources``: declared schemas, log readers and table writers.
- ``functions``: column expressions (name keys, season arithmetic, number
  parsing, tiers and formatting).
- ``operators``: DataFrame -> DataFrame steps (landing, panel, scoring, linkage,
  careers, ranking, quality reports and text).
- ``plans``: one run of the whole job over a folder of logs, and the named jobs.
- ``streaming``: restartable Structured Streaming versions of the landing,
  mix-ranking and description jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
