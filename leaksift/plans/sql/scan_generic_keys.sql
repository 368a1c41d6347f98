SELECT * FROM $category_findings('Entropy')
