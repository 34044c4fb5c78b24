"""End-to-end pipelines of both detectors and the named jobs built on them."""
