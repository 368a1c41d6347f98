SELECT * FROM $category_findings('Cloud Keys')
