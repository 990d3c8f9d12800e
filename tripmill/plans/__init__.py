"""Composed flows: the lazy stage graph, the stored layers and ready-to-run jobs."""
