"""Reports, audits and multi-stage jobs built from the operators."""
