"""Table-level jobs, reports and end-to-end flows, as DataFrame functions."""
