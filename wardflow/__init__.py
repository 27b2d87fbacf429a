"""wardflow: Spark jobs that clean, de-identify, model and analyse hospital encounter data.

Every operator is a plain function from DataFrame(s) to DataFrame built from Spark's
built-in expressions, so Catalyst can prune, push down and fuse the whole chain.
"""

__all__ = ["schema", "runtime"]
