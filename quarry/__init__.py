"""quarry: batch and streaming analytics jobs on Spark DataFrames.

Jobs for a review site (reports, denormalised reviews, graph and text
models), staff records, a patient register and product sales, built from
column expressions (:mod:`quarry.functions`), DataFrame operators
(:mod:`quarry.operators`), readers and writers (:mod:`quarry.sources`,
:mod:`quarry.sinks`), batch plans (:mod:`quarry.plans`) and streaming jobs
(:mod:`quarry.streaming`).
"""

__version__ = "0.1.0"
