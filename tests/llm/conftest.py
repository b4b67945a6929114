from tests.conftest import scratch_dir, sf001, spark

__all__ = ["scratch_dir", "sf001", "spark"]
