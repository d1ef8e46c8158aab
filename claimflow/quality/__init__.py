"""Data quality: rules, suites, the gold quality gate, audits and schema drift reports."""
