"""DataFrame operators: denormalising, layout, audits, statistics and run-log reports."""
