"""DuckDB SQL that states what a job returns, one file per job.

Each file is a query over the input tables registered as views under their own
names (issue_labels, issue_summaries, relabelled_issues, issue_pages). Tests
run both the Spark job and its SQL and compare the rows.

A line ``--@name`` inside a query stands for the common table expressions in
``name.cte``: ``summary_stems`` (kept tokens and Porter stems of every summary)
and ``prepared_corpus`` (the corpus with its prepared terms). ``--@prepared_corpus
unlabelled_rows`` adds the rows of ``unlabelled_rows.cte`` to that corpus.
``model_scores`` trains and applies several models, and ``model_metrics`` measures them.
``page_summaries`` has the summaries of all usable pages.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(sql: str) -> str:
    lines = []
    for line in sql.splitlines():
        if line.startswith("--@"):
            name, *more = line[3:].split()
            found = (_HERE / f"{name}.cte").read_text().rstrip()
            lines.append(found.replace("--+more_rows", (_HERE / f"{more[0]}.cte").read_text().rstrip())
                         if more else found)
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def oracle_queries() -> dict[str, str]:
    """{job name: SQL text} for every .sql file beside this module."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
