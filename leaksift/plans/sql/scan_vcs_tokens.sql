SELECT * FROM $category_findings('VCS Tokens')
