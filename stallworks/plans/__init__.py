"""Multi-step pipelines: warehouse load, model builds and the monthly refresh."""
