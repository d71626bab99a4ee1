"""The five KPI views, written in Spark SQL so a catalog can store them. Tests check that they match the operators."""

from pathlib import Path


def view_definitions(database: str) -> dict[str, str]:
    """Return each view's SQL query over the warehouse tables in ``database``, keyed by view name."""
    files = sorted(Path(__file__).parent.glob("*.sql"))
    return {
        file.stem: file.read_text(encoding="utf-8").format(database=database)
        for file in files
    }
