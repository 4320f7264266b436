"""End-to-end load jobs: raw node or document tables -> stored, checked tables."""
