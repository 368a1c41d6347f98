SELECT * FROM $category_findings('Tokens')
