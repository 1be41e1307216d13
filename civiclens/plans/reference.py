"""Reference SQL kept beside the jobs: plain DuckDB-dialect statements
that state what a job returns, over views named like the source tables.
The test suite runs them and compares their result with the job's."""

from __future__ import annotations

from importlib import resources

# Named fragments other statements include as "{name}".
_FRAGMENTS = ["parsed_expenses", "federal_candidates", "federal_assets", "federal_donations",
              "conformed_donations", "roster_latest", "accepted_votes",
              "current_contracts", "ingested_partners", "partner_links",
              "gazette_publications", "lawsuit_hits", "party_terms"]


def reference_sql(name: str) -> str:
    """The statement for job ``name`` with its fragments filled in."""
    text = resources.files("civiclens.plans").joinpath(f"{name}.sql").read_text()
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            body = resources.files("civiclens.plans").joinpath(f"{frag}.sql").read_text()
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
            text = text.replace(token, body)
    return text


def available() -> list[str]:
    names = []
    for entry in resources.files("civiclens.plans").iterdir():
        if entry.name.endswith(".sql") and entry.name[:-4] not in _FRAGMENTS:
            names.append(entry.name[:-4])
    return sorted(names)
