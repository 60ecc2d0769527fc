"""Data-quality expectations, suites, the publish gate and the stored report."""
