from chatweir.cli import main

main()
