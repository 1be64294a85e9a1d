"""Input readers with validation, and storage for job output tables and reports."""
