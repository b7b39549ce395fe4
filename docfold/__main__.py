from docfold.cli import main

main()
