"""talentlake: a Spark-native labor-market lake.

Raw job postings, salary records, developer surveys, employment series and
code-hosting events move through bronze, silver and gold tables; on top sit
dashboard statistics, salary models, a skill-demand forecast, a rule-based
skill recommender and job-event streams.  Every transform is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions so that
Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
