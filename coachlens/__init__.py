"""Review analytics for intercity bus services, written as Spark jobs.

The package turns captured listing and review pages into typed review tables,
cleans and de-duplicates them, scores sentiment against a lexicon table and
answers the questions travellers and operators ask of the loaded review table.
Everything is DataFrame code: callers pass a SparkSession and table paths and
get lazy DataFrames back.
"""

__all__ = ["schema", "session"]
