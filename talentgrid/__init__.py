"""talentgrid: workforce and regional skill analytics on Spark.

The package turns raw tables of worker profile submissions, scoring requests,
proof-of-work evidence, questionnaire answers and regional indicators into
clean views, regional analytics, rule-based assessments and trained models.
Every operator is a function of DataFrames that returns a DataFrame (or a
fitted model), so Catalyst sees whole plans and can prune, push down and
pipeline them.

Sub-packages:

* ``functions``  - column expressions shared by the operators (rounding,
  shares, bands, seeded hashes, history parsing).
* ``sources``    - table readers with explicit schemas, previews, exports.
* ``operators``  - cleaning, features, regional analytics, markets, trends,
  policy, rule-based scoring, evidence and questionnaire operators.
* ``models``     - MLlib pipelines and the isolation forest.
* ``plans``      - end-to-end jobs that read a folder of tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
