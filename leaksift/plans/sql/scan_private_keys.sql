SELECT * FROM $category_findings('Private Keys')
