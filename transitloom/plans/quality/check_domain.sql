FROM domain_violations
