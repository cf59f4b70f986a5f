"""govlens: data-governance analytics on Spark.

Cleans audit exports (site inventories, sensitive-data detections, licence
assignments, sharing links), maps legacy labels onto four sensitivity tiers,
classifies and scans documents, and reports label coverage, licence readiness,
unsafe sharing and the sensitive content an AI assistant could reach.
"""

__version__ = "0.1.0"
