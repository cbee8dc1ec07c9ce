FROM orphan_violations
