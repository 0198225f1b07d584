"""Column functions: the HTML scan, link rules, page measures and URL keys."""
