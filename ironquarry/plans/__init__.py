"""End-to-end jobs that write output: builds, exports, publishing and dataset maintenance."""
