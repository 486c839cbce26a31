"""dukkan: Spark jobs for the data work of an online shop selling software licence keys.

Every public function takes and returns DataFrames. Readers and writers live in
``dukkan.sources``; column expressions, schemas and ranking helpers in
``dukkan.functions``; table-level operators in ``dukkan.operators``; end-to-end
jobs over a folder of tables in ``dukkan.plans``; micro-batch jobs in
``dukkan.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
